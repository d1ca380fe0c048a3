"""Tests that stores replace whole partitions atomically and never modify existing files."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from verdigrid.storage.files import Location
from verdigrid.storage.store import Store


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "k INT, v STRING, p STRING"
    )


def test_upsert_and_delete_rewrite_only_affected_partitions(spark, rows, tmp_path):
    store = Store(spark, tmp_path)
    unchanged_rows = [(2, "b", ""), (5, "e", "still")]
    with store.commit() as txn:
        txn.append(
            "t",
            rows((1, "a", ""), (3, "c", "é/%=\n"), (4, "d", "gone"), *unchanged_rows),
            ["p"],
        )
    snapshot_df = store.read("t")
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    with store.commit() as txn:
        txn.upsert("t", rows((1, "new", ""), (3, "new", "é/%=\n")), ["k"], ["p"])
        assert txn.delete("t", rows((0, "d", ""), (0, "absent", "")).select("v")) == {
            ("gone",)
        }
        assert store.read("t").count() == 5

    current_df = store.read("t")
    assert sorted(current_df.collect()) == sorted(
        [(1, "new", ""), (3, "new", "é/%=\n"), *unchanged_rows]
    )
    assert "Join" not in current_df._jdf.queryExecution().optimizedPlan().toString()
    assert [write.partitions for write in store.writes("t")][0] == [("still",)] and len(
        store.superseded()
    ) == 3
    assert snapshot_df.count() == 5 and all(
        file.read_bytes() == content for file, content in original_files.items()
    )
    assert (
        store.read("t", {("still",), ("unknown",)}).collect() == unchanged_rows[1:]
        and store.read("t", set()).collect() == []
    )


def test_truncated_table_keeps_schema_and_accepts_new_rows(spark, rows, tmp_path):
    store = Store(spark, tmp_path)
    for expected in ([], [(1, "a", "x")], [], [(2, "b", "y")]):
        with store.commit() as txn:
            txn.drop("t", {()})
            txn.upsert("t", rows(*expected), ["k"], ["p"])
        assert (
            store.read("t").columns == ["k", "v", "p"]
            and store.read("t").collect() == expected
        )


def test_concurrent_commit_conflict_fails_slower_writer(spark, rows, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.commit("slow") as slow_txn:
        slow_txn.replace("t", rows((9, "lost", "")))
        with Store(spark, tmp_path).commit("quick") as fast_txn:
            fast_txn.replace("t", rows((1, "a", "")))
    assert store.steps() == ["quick"] and store.read("t").collect() == [(1, "a", "")]


def test_commit_record_is_never_overwritten(spark, tmp_path, monkeypatch):
    # Simulate a race in which the existence check runs just before another writer publishes.
    monkeypatch.setattr(Location, "exists", lambda _: False)
    Location(spark, tmp_path / "record").publish_text("first")
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path / "record").publish_text("second")
    assert Location(spark, tmp_path / "record").read_text() == "first"


def test_long_history_does_not_grow_commit_records_or_require_log_replay(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    for i in range(100, 200):
        with store.commit() as txn:
            txn.properties["number"] = i
            if i % 33 == 1:
                txn.log("events", spark.range(i, i + 1, numPartitions=1))
    first_commit, *_, last_commit = sorted((tmp_path / "_commits").glob("*.json"))
    assert first_commit.stat().st_size == last_commit.stat().st_size
    assert sorted(row.id for row in store.added("events").collect()) == [
        100,
        133,
        166,
        199,
    ]

    location_spy = Mock(wraps=Location)
    monkeypatch.setattr("verdigrid.storage.store.Location", location_spy)
    assert (
        Store(spark, tmp_path).properties == {"number": 199}
        and location_spy.call_count < 25
    )


def test_small_partitions_share_files_but_update_independently(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("verdigrid.storage.store.SMALL_BYTES", 1000)
    partition_names = ["", "é/%=\n", "gone", *map(str, range(300))]
    store = Store(spark, tmp_path)
    input_rows = [
        *((k, "v", name) for k, name in enumerate(partition_names)),
        (999, "v" * 999, "big"),
    ]
    with store.commit() as txn:
        txn.expect_partitions(len(input_rows))
        assert sorted(txn.append("t", rows(*input_rows), ["p"]).collect()) == input_rows
    assert len(store.read("t").inputFiles()) < 10 and [
        folder.name for folder in tmp_path.rglob("p=*")
    ] == ["p=big"]
    assert store.partitions("t") == {(name,) for *_, name in input_rows}
    partition_df = store.read("t", {(partition_names[1],)})
    assert (
        partition_df.collect() == [input_rows[1]]
        and len(partition_df.inputFiles()) == 1
    )

    with store.commit() as txn:
        txn.upsert("t", rows((0, "new", ""), (1000, "new", "7")), ["k"], ["p"])
        assert txn.delete("t", rows(input_rows[2]).select("k")) == {("gone",)}
    expected = [(0, "new", ""), input_rows[1], *input_rows[3:], (1000, "new", "7")]
    assert (
        sorted(Store(spark, tmp_path).read("t").collect()) == expected
        and not store.superseded()
    )
    with store.commit() as txn:
        txn.drop("t", {()})
    assert (
        set(store.superseded()) >= set(map(str, tmp_path.rglob("pack=*")))
        and store.read("t").isEmpty()
    )


def test_row_groups_hold_many_small_tiles_or_few_large_tiles(spark, tmp_path):
    # Partition 0 has 19 large rows and one small row; every other partition has one small row.
    cells_expr = "array_repeat(1D, IF(id < 19, 5000, 4)) AS cells"
    store = Store(spark, tmp_path)
    input_df = spark.range(1000, numPartitions=1)
    with store.commit() as txn:
        txn.expect_partitions(1000)
        txn.append(
            "t",
            input_df.selectExpr("id", "IF(id < 20, 0, id) AS p", cells_expr),
            ["p"],
            256 * 256,
        )
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("pack=*/*.parquet")]
    assert sorted((footer.num_rows, footer.num_row_groups) for footer in footers) == [
        (20, 2),
        (980, 4),
    ]
    lengths_df = store.read("t").selectExpr("id", "size(cells)")
    assert sorted(lengths_df.collect()) == [
        (k, 5000 if k < 19 else 4) for k in range(1000)
    ]
    for partition, ids in (("0", list(range(20))), ("77", [77])):
        partition_df = Store(spark, tmp_path).read("t", {(partition,)})
        assert [row.id for row in partition_df.collect()] == ids and len(
            partition_df.inputFiles()
        ) == 1


def test_commit_collects_one_row_per_pack_and_does_not_reread_its_record(
    spark, tmp_path, monkeypatch
):
    def collect_spy(df):
        collected_rows.extend(result := original_collect(df))
        return result

    input_df = spark.range(1000, numPartitions=2).selectExpr(
        "id", "concat('é', id) AS p"
    )
    store = Store(spark, tmp_path)
    collected_rows = []
    original_collect = type(input_df).collect
    with monkeypatch.context() as patch:
        patch.setattr(type(input_df), "collect", collect_spy)
        patch.setattr(Location, "read_text", Mock(side_effect=AssertionError))
        with store.commit() as txn:
            txn.expect_partitions(1000)
            txn.append("t", input_df, ["p"])
        assert len(collected_rows) == 2 and store.partitions("t") == {
            (f"é{k}",) for k in range(1000)
        }
    assert Store(spark, tmp_path).record() == store.record()
