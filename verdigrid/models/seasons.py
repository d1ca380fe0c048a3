"""Time series models of field NDVI: an annual seasonal curve and a forecast for the next satellite pass."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from verdigrid.functions.dates import period_start, utc_day
from verdigrid.functions.sql import double_literal, aliased_exprs, with_exprs
from verdigrid.models.forest import build_feature_vector
from verdigrid.operators.fields import with_previous_reading, with_weather
from verdigrid.operators.histories import YEAR_DAYS
from verdigrid.operators.skew import lookup_join
from verdigrid.operators.zonal import SERIES_KEY
from verdigrid.storage.scratch import checkpoint

_REFERENCE_TIMESTAMP = "TIMESTAMP'2022-01-01 00:00:00Z'"
_MIN_AMPLITUDE = 1e-6
_WEATHER_HOURS = 24

# Features for predicting the change since the previous pass. "pull" is a mean-reversion term that corrects cloudy
# or otherwise anomalous readings. Seasonal terms interact with "swing", the field's historical standard deviation.
_FORECAST_FEATURES = (
    "previous_mean",
    "pull",
    "coalesce(past_peak - previous_mean, 0)",
    *(
        f"{term}{scale}"
        for term in ("season_cos", "season_sin", "last_cos", "last_sin")
        for scale in ("", " * swing")
    ),
    "int(clouds IS NULL)",
    "coalesce(clouds, 0)",
    "coalesce(clouds, 0) * (previous_mean + pull)",
    "coalesce(humidity, 0)",
)


def fit_seasonal_curves(readings_df: DataFrame, min_days: int) -> DataFrame:
    """Fit ``base_level + amplitude * cos(2 pi (day - peak_day) / 365.25)`` to each series by least squares.

    The curve is linear in a cosine and a sine term, so it can be solved from a single aggregation of
    covariances. Series with readings on fewer than ``min_days`` distinct days of the year are excluded.
    """
    terms_df = with_exprs(
        readings_df,
        c=f"cos({_phase_expr('instant')})",
        s=f"sin({_phase_expr('instant')})",
        v="mean_ndvi",
    )
    moments_df = terms_df.groupBy(*SERIES_KEY).agg(
        *aliased_exprs(
            readings="count(*)",
            days=f"size(collect_set(dayofyear({utc_day('instant')})))",
        ),
        *aliased_exprs(**{name: f"avg({name})" for name in "csv"}),
        *aliased_exprs(
            **{
                a + b: f"covar_pop({a}, {b})"
                for a, b in ("cc", "cs", "ss", "cv", "sv", "vv")
            }
        ),
    )
    coefficients_df = with_exprs(
        moments_df.where(f"days >= {int(min_days)}"),
        a="try_divide(cv * ss - sv * cs, cc * ss - cs * cs)",
        b="try_divide(sv * cc - cv * cs, cc * ss - cs * cs)",
    )
    peak_day_expr = f"pmod(atan2(b, a) / (2 * pi()) * {double_literal(YEAR_DAYS)}, {double_literal(YEAR_DAYS)})"
    return coefficients_df.select(
        *SERIES_KEY,
        "readings",
        *aliased_exprs(
            base_level="v - a * c - b * s",
            amplitude="hypot(a, b)",
            peak_day=f"IF(hypot(a, b) < {double_literal(_MIN_AMPLITUDE)}, NULL, {peak_day_expr})",
            rmse="sqrt(greatest(vv - a * cv - b * sv, 0))",
        ),
    )


def build_forecast_inputs(
    readings_df: DataFrame, fields_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Build point-in-time features for each reading that has a previous one. Expects one ring per field."""
    readings_df = checkpoint(
        readings_df.select(
            *SERIES_KEY,
            "instant",
            "mean_ndvi",
            *aliased_exprs(month=period_start("month")),
        )
    )
    # Pre-aggregate the history by month to limit the window to twelve rows per year.
    monthly_df = readings_df.groupBy(*SERIES_KEY, "month").agg(
        *aliased_exprs(level="avg(mean_ndvi)")
    )
    history_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    history_df = with_exprs(
        monthly_df,
        past_mean=f"avg(level) {history_window}",
        past_peak=f"max(level) {history_window}",
        swing=f"coalesce(stddev_pop(level) {history_window}, 0)",
    )
    # Seasons are offset by half a year between the two hemispheres.
    history_df = history_df.drop("level").join(
        fields_df.selectExpr("field_id", "IF(ring[0].lat < 0, -1, 1) AS north"),
        "field_id",
    )
    enriched_df = with_weather(
        with_previous_reading(readings_df).where("previous_mean IS NOT NULL"),
        weather_df,
        _WEATHER_HOURS,
    )
    return with_exprs(
        lookup_join(enriched_df, history_df, [*SERIES_KEY, "month"], ["instant"]),
        pull="coalesce(past_mean - previous_mean, 0)",
        season_cos=f"north * cos({_phase_expr('instant')})",
        season_sin=f"north * sin({_phase_expr('instant')})",
        last_cos=f"north * cos({_phase_expr('previous_instant')})",
        last_sin=f"north * sin({_phase_expr('previous_instant')})",
    )


def fit_forecast(inputs_df: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression to the NDVI change between passes. Return None if the input is empty."""
    if inputs_df.isEmpty():
        return None
    training_df = inputs_df.select(
        build_feature_vector(_FORECAST_FEATURES),
        *aliased_exprs(label="mean_ndvi - previous_mean"),
    )
    return LinearRegression(solver="normal", regParam=0.002).fit(training_df)


def with_forecast(
    inputs_df: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add the ``predicted`` column, falling back to the previous reading if there is no model."""
    if model is None:
        return with_exprs(inputs_df, predicted="previous_mean")
    scored_df = model.transform(
        inputs_df.select("*", build_feature_vector(_FORECAST_FEATURES))
    )
    return scored_df.select(
        *inputs_df.columns,
        *aliased_exprs(
            predicted="previous_mean + IF(abs(prediction) < double('inf'), prediction, 0)"
        ),
    )


def _phase_expr(timestamp_col: str) -> str:
    return f"(2 * pi() * (unix_micros({timestamp_col}) - unix_micros({_REFERENCE_TIMESTAMP})) / {double_literal(YEAR_DAYS * 86400e6)})"
