"""Tests for behaviour common to all jobs: handling empty tables and running from the CLI."""

import pytest

from tests.support import Tables, thorough_case
from verdigrid import cli


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("empty"))


def test_cli_options_match_job_signature():
    argv = "ingest_layer_folder in --output out --layer a --epsg 4326 --scheme floating --no-pyramid".split()
    options = vars(cli.build_parser().parse_args(argv))
    expected = {
        "source": "in",
        "output": "out",
        "layer": "a",
        "epsg": 4326,
        "scheme": "floating",
        "pyramid": False,
    }
    assert options.items() >= (expected | {"tile_size": 256}).items()


def test_job_runs_from_cli(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "vegetation_area",
            odd.path,
            "--edges",
            "1000",
            "2000",
            "--result",
            f"{tmp_path}/areas",
        ]
    )
    assert {
        row.vegetation for row in spark.read.parquet(f"{tmp_path}/areas").collect()
    } == {"low", "nodata"}
