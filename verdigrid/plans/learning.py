"""Machine learning jobs: land-cover and cloud classification, principal components, seasonal curves and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.cells import all_valid
from verdigrid.functions.dates import utc_timestamp_literal
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.layout import FloatingLayout
from verdigrid.models.clouds import (
    predict_cloud_masks,
    fit_cloud_model,
    compute_mask_agreement,
    with_holdout_split,
)
from verdigrid.models.clusters import cluster_spectral_classes
from verdigrid.models.components import compute_principal_axes, project_onto_axes
from verdigrid.models.land_cover import (
    accuracy,
    compute_confusion_counts,
    predict_land_cover,
    fit_land_cover,
)
from verdigrid.models.seasons import (
    fit_forecast,
    fit_seasonal_curves,
    build_forecast_inputs,
    with_forecast,
)
from verdigrid.operators.merge import merge_tiles
from verdigrid.operators.points import sample_cells
from verdigrid.operators.scenes import stack_scene_bands
from verdigrid.operators.zonal import SERIES_KEY, compute_field_readings
from verdigrid.sources.polygons import build_field_bounding_boxes, read_fields
from verdigrid.sources.rasters import CorruptFileTracker
from verdigrid.sources.scene_folders import (
    QUALITY_BAND,
    SENSOR_BANDS,
    audit_folders,
    describe_files,
    build_quarantine_report,
)
from verdigrid.sources.tables import read_files, read_table, read_tiles, reads_images
from verdigrid.sources.weather import parse_weather
from verdigrid.storage.catalog import Catalog, write_tiles
from verdigrid.storage.outputs import write_parquet, write_table
from verdigrid.storage.scratch import checkpoint, resolve_output_folder
from verdigrid.tiles import BANDS, LEVEL_KEY


def cluster_cells(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    classes: int = 6,
    iterations: int = 20,
) -> DataFrame:
    """Cluster all cells into spectral classes to produce an initial, unsupervised land-cover map.

    Writes the map as a catalog, with the cluster centres in its ``centres`` table.
    """
    tiles, centres = cluster_spectral_classes(
        merge_tiles(read_tiles(spark, source, *BANDS)), classes, iterations
    )
    with Catalog(spark, resolve_output_folder(spark, output)).commit() as transaction:
        transaction.replace("centres", centres)
        saved_tiles = write_tiles(transaction, tiles)
    return saved_tiles.world_cells().select(*LEVEL_KEY, "gx", "gy", "spectral_class")


def classify_land_cover(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    hold_out: int = 5,
) -> DataFrame:
    """Train a land-cover classifier on labelled ground points, apply it to all cells and evaluate it.

    Points whose id is divisible by ``hold_out`` form the holdout set. Writes the ``model``, the catalog
    ``cover`` with each cell's index into the model's labels, and the holdout ``accuracy`` and ``confusion``.
    """
    output_folder = resolve_output_folder(spark, output)
    tiles = merge_tiles(read_tiles(spark, catalog or source, *BANDS))
    samples = sample_cells(read_table(spark, source, "ground_points"), tiles).where(
        all_valid(*BANDS)
    )
    samples = checkpoint(
        with_exprs(samples, held_out=f"point_id % {int(hold_out)} = 0")
    )
    model = fit_land_cover(samples.where("cover IS NOT NULL AND NOT held_out"))
    model.save(spark, f"{output_folder}/model")
    Catalog(spark, f"{output_folder}/cover").save(predict_land_cover(tiles, model))

    predictions = model.predict(samples).withColumn("predicted", model.label("STRING"))
    confusion = write_table(
        compute_confusion_counts(predictions.where("held_out")),
        f"{output_folder}/confusion",
    )
    write_parquet(accuracy(confusion), f"{output_folder}/accuracy")
    return predictions.select("point_id", *LEVEL_KEY, "cover", "held_out", "predicted")


@reads_images
def detect_clouds(
    spark: SparkSession, source: str, output: str | None = None, hold_out: int = 3
) -> DataFrame:
    """Train a cloud mask model on scenes that have a quality band, and apply it to all scenes.

    Every ``hold_out``-th labelled scene is held out from training. Writes the ``model`` and
    georeferenced ``masks``, and returns the agreement between mask and quality band for each scene.
    Corrupt blocks are excluded from training; ``quarantine`` lists their files and the rejected scenes.
    """
    files = read_files(spark, source, "scene_files")
    output_folder = resolve_output_folder(spark, output)
    scene_folders = audit_folders(describe_files(files, [*SENSOR_BANDS, QUALITY_BAND]))
    scene_folders = checkpoint(
        with_exprs(scene_folders, reason="band_fault").drop("metadata")
    )
    scenes = with_holdout_split(scene_folders.where("bands_ok"), hold_out)
    corrupt_files = CorruptFileTracker(files)
    tiles = stack_scene_bands(
        files,
        scenes,
        SENSOR_BANDS,
        FloatingLayout(64),
        ["labelled", "held_out"],
        corrupt_files,
    )
    tiles = tiles.with_frame(checkpoint(tiles.frame))
    write_parquet(
        build_quarantine_report(scene_folders, corrupt_files),
        f"{output_folder}/quarantine",
    )
    model = fit_cloud_model(tiles.where("labelled AND NOT held_out"))
    model.save(spark, f"{output_folder}/model")
    masks = predict_cloud_masks(tiles, model)
    saved_df = write_table(
        masks.frame, f"{output_folder}/masks", row_cells=masks.tile_cells
    )
    return compute_mask_agreement(scenes, masks.with_frame(saved_df))


def band_components(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run PCA on each layer's bands, and write the cells projected onto the components as a catalog."""
    tiles = merge_tiles(read_tiles(spark, source))
    axes = checkpoint(compute_principal_axes(tiles))
    num_bands = len(tiles.bands)
    Catalog(spark, resolve_output_folder(spark, output)).save(
        project_onto_axes(tiles, axes)
    )
    weight_exprs = {
        f"{band}_weight": f"weights[number * {num_bands} + {index}]"
        for index, band in enumerate(tiles.bands)
    }
    return axes.selectExpr(
        "*", "posexplode(eigenvalues) AS (number, eigenvalue)"
    ).select(
        *LEVEL_KEY,
        *aliased_exprs(component="number + 1", cells="cells", eigenvalue="eigenvalue"),
        *aliased_exprs(
            explained="eigenvalue / aggregate(eigenvalues, 0D, (sum, value) -> sum + value)",
            **weight_exprs,
        ),
    )


def fit_field_seasons(
    spark: SparkSession, source: str, catalog: str | None = None, min_days: int = 6
) -> DataFrame:
    """Fit an annual growth curve to each field's NDVI, and return its baseline, amplitude and peak day."""
    tiles = read_tiles(spark, catalog or source, timed=True)
    return fit_seasonal_curves(
        compute_field_readings(read_fields(spark, source), tiles), min_days
    )


def forecast_field_ndvi(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    since: str = "2023-07-01",
) -> DataFrame:
    """Predict each field's NDVI at every pass from ``since`` on, using its history, the season and the weather.

    The ``model`` is trained only on earlier passes. ``errors`` compares its RMSE with that of a
    persistence baseline, which repeats the previous reading.
    """
    output_folder = resolve_output_folder(spark, output)
    bounding_boxes = build_field_bounding_boxes(
        read_table(spark, source, "field_vertices")
    )
    readings = compute_field_readings(
        read_fields(spark, source), read_tiles(spark, catalog or source, timed=True)
    )
    weather = parse_weather(read_table(spark, source, "weather_responses"))
    features = checkpoint(build_forecast_inputs(readings, bounding_boxes, weather))
    is_future = F.col("instant") >= utc_timestamp_literal(since)
    if model := fit_forecast(features.where(~is_future)):
        model.save(f"{output_folder}/model")
    forecasts = with_forecast(features.where(is_future), model)
    rmse_exprs = {
        f"{column}_rmse": f"sqrt(avg(pow({column} - mean_ndvi, 2)))"
        for column in ("predicted", "previous_mean")
    }
    write_parquet(
        forecasts.agg(*aliased_exprs(forecasts="count(*)", **rmse_exprs)),
        f"{output_folder}/errors",
    )
    return forecasts.select(
        *SERIES_KEY, "instant", "mean_ndvi", "previous_mean", "predicted"
    )
