"""Map projections as Spark SQL expressions."""

from pyspark.sql import DataFrame

from verdigrid.functions import geodesy
from verdigrid.functions.sql import double_literal, with_exprs


def mercator_x(lng: str) -> str:
    """Convert a longitude to a Web Mercator easting in meters."""
    return f"({double_literal(geodesy.EARTH_RADIUS)} * radians({lng}))"


def mercator_y(lat: str) -> str:
    """Convert a latitude to a Web Mercator northing in meters."""
    return f"({double_literal(geodesy.EARTH_RADIUS)} * asinh(tan(radians({lat}))))"


def is_in_mercator_bounds(lat: str = "lat", lng: str = "lng") -> str:
    """Check whether a point is within the Web Mercator tile grid. Null coordinates evaluate to false."""
    return f"coalesce(abs({lat}) < {double_literal(geodesy.MAX_MERCATOR_LAT)} AND {lng} >= -180 AND {lng} < 180, false)"


def utm_epsg(lat: str = "lat", lng: str = "lng") -> str:
    """Return the EPSG code of the regular six-degree UTM zone containing a point."""
    return f"int(IF({lat} >= 0, 32601, 32701) + floor(({lng} + 180) / 6))"


def central_meridian(epsg: str) -> str:
    """Return the longitude of a UTM zone's central meridian."""
    return f"({epsg} % 100 * 6 - 183)"


def with_utm(df: DataFrame, epsg: str, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Add ``easting`` and ``northing`` columns in the UTM zone given by the SQL expression ``epsg``."""
    e = double_literal(geodesy.ECCENTRICITY)
    radius = double_literal(geodesy.UTM_RADIUS)
    df = with_exprs(
        df,
        _lam=f"radians({lng} - {central_meridian(epsg)})",
        _tau=f"sinh(asinh(tan(radians({lat}))) - {e} * atanh({e} * sin(radians({lat}))))",
    )
    df = with_exprs(
        df, _xi="atan2(_tau, cos(_lam))", _eta="atanh(sin(_lam) / hypot(1, _tau))"
    )
    xi, eta = _sum_kruger_series(geodesy.FORWARD_SERIES)
    return with_exprs(
        df,
        easting=f"{double_literal(geodesy.FALSE_EASTING)} + {radius} * {eta}",
        northing=f"{_false_northing(epsg)} + {radius} * {xi}",
    ).drop("_lam", "_tau", "_xi", "_eta")


def with_lat_lng(
    df: DataFrame, epsg: str, easting: str = "easting", northing: str = "northing"
) -> DataFrame:
    """Add ``lat`` and ``lng`` columns for points in the UTM zone given by the SQL expression ``epsg``."""
    radius = double_literal(geodesy.UTM_RADIUS)
    df = with_exprs(
        df,
        _xi=f"({northing} - {_false_northing(epsg)}) / {radius}",
        _eta=f"({easting} - {double_literal(geodesy.FALSE_EASTING)}) / {radius}",
    )
    xi, eta = _sum_kruger_series(geodesy.INVERSE_SERIES)
    df = with_exprs(
        with_exprs(df, _xi=xi, _eta=eta), _chi="asin(sin(_xi) / cosh(_eta))"
    )
    sine_series = " + ".join(
        f"{double_literal(c)} * sin({2 * k} * _chi)"
        for k, c in enumerate(geodesy.LATITUDE_SERIES, 1)
    )
    return with_exprs(
        df,
        lat=f"degrees(_chi + ({sine_series}))",
        lng=f"{central_meridian(epsg)} + degrees(atan2(sinh(_eta), cos(_xi)))",
    ).drop("_xi", "_eta", "_chi")


def _false_northing(epsg: str) -> str:
    return f"IF({epsg} > 32700, {double_literal(geodesy.FALSE_NORTHING_SOUTH)}, 0)"


def _sum_kruger_series(coefficients: tuple[float, ...]) -> tuple[str, str]:
    """Return the real and imaginary parts of Krüger's series at the complex angle ``_xi + i * _eta``."""
    terms = [
        (double_literal(coefficient), 2 * k)
        for k, coefficient in enumerate(coefficients, 1)
    ]
    real = " + ".join(f"{c} * sin({k} * _xi) * cosh({k} * _eta)" for c, k in terms)
    imaginary = " + ".join(f"{c} * cos({k} * _xi) * sinh({k} * _eta)" for c, k in terms)
    return f"(_xi + ({real}))", f"(_eta + ({imaginary}))"
