"""Tests for table storage under batch replays, write failures and concurrent reads."""

from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import executed_plan
from tests.tables import frame, collect_rows
from txlens.plans.lookup import build_pushdown_filter
from txlens.sources.tables import AppendTable, VersionedTable

SCHEMA = "name string, value bigint"


def rows(spark, **values):
    return frame(
        spark,
        [{"name": name, "value": value} for name, value in values.items()],
        SCHEMA,
    )


def make_failing_df(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "'x' AS name", "if(id < 3, id, raise_error('lost')) AS value"
    )


def content(table):
    return collect_rows(table.read(), "name", "value")


@pytest.mark.parametrize("kind", [AppendTable, VersionedTable])
def test_missing_table_reads_as_empty_with_schema(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "missing"), SCHEMA)
    assert content(table) == [] and table.last_batch() is None
    assert table.read().dtypes[:2] == [("name", "string"), ("value", "bigint")]


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, a=1), 0)
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.append(make_failing_df(spark), 1)
    assert content(table) == [("a", 1)]
    for _ in range(2):
        table.append(rows(spark, b=2), 1)
    assert collect_rows(spark.read.parquet(str(tmp_path)), "name", "batch_id") == [
        ("a", 0),
        ("b", 1),
    ]
    assert table.last_batch() == 1


def test_corrupt_file_raises_instead_of_reading_as_empty(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, a=1), 0)
    # Simulate a corrupt Parquet file.
    (tmp_path / "batch_id=0" / "part-9.parquet").write_text("not a Parquet file")
    with pytest.raises((Py4JJavaError, PySparkException)):
        content(table)


def test_uncommitted_version_is_skipped_and_write_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, stale=0), 3)
    table.replace(rows(spark, a=1, b=2).repartition(2), 4)
    uncommitted_dir = tmp_path / table.replace(rows(spark, c=3), 5)
    (uncommitted_dir / "_SUCCESS").unlink()
    # Simulate a corrupt Parquet file left by an interrupted write.
    (uncommitted_dir / "part-9.parquet").write_text("cut off")

    reader = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert collect_rows(reader.read(batch_column="batch"), "name", "batch") == [
        ("a", 4),
        ("b", 4),
    ]
    reader.replace(rows(spark, d=4), 5)
    assert content(table) == [("d", 4)]


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["name"], max_changes=3)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"b": 2, "c": 2}, {"c": None}, {}, {"a": 5}, {"d": 6}]
    ):
        table.upsert(rows(spark, **changes), batch_id)
        table.upsert(rows(spark, replayed=0), batch_id)
        expected |= changes
        assert content(table) == sorted(expected.items())
    assert collect_rows(table.read_last_write(), "name") == [("d",)]
    assert len(list(tmp_path.glob("*-full"))) == 2


def test_cleanup_removes_only_superseded_versions_from_same_writer(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(rows(spark, earlier_run=0), 0)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, retention=timedelta(0))
    for batch_id in (1, 2):
        table.replace(rows(spark, a=batch_id), batch_id)
    previous_snapshot = table.read()
    table.replace(rows(spark, a=3), 3)
    assert collect_rows(previous_snapshot, "value") == [(2,)]
    assert [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())] == [
        "batch0",
        "batch2",
        "batch3",
    ]


def test_large_upsert_is_merged_by_key_without_broadcast(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["name"])
    table.upsert(spark.range(-5, 5).selectExpr("string(id) AS name", "1L AS value"), 0)
    table.upsert(
        spark.range(500_001).selectExpr("string(id) AS name", "2L AS value"), 1
    )
    value_counts = table.read().groupBy("value").count()
    assert "Broadcast" not in executed_plan(value_counts)
    assert sorted(value_counts.collect()) == [(1, 5), (2, 500_001)]


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    options = {"part": "len(name)", "max_changes": 2, "retention": timedelta(0)}
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"], **options)
    expected = {}
    batches = [
        {"a": 1, "b": 1, "cc": 1},
        {"a": 2},
        {"ddd": 3},
        {"b": 4},
        {},
        {},
        {},
        {"e": 7},
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(rows(spark, **changes), batch_id, mark=-batch_id)
        expected |= changes
        assert (
            content(table) == sorted(expected.items())
            and table.last_mark() == -batch_id
        )
    retained_partitions = sorted(
        (path.name, path.parent.name.split("-")[1])
        for path in tmp_path.glob("*/part=*")
    )
    assert retained_partitions == [
        ("part=1", "batch4"),
        ("part=2", "batch0"),
        ("part=3", "batch2"),
    ]


@pytest.mark.parametrize("part", [None, "ascii(name) % 2"])
def test_compaction_rewrites_large_base_only_after_enough_changes(
    spark, tmp_path, part
):
    options = {
        "part": part,
        "sorted_by": ["name"],
        "max_changes": 2,
        "retention": timedelta(0),
    }
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"], **options)
    batches = [
        dict.fromkeys(map(str, range(1000)), 0),
        {"1": 1, "new": 1},
        {"1": 2},
        {"1": 3},
        {"2": 4},
    ]
    batches += [dict.fromkeys(map(str, range(2, 300)), 5), {"3": 6}]
    expected, latest_version_types = {}, []
    for batch_id, changes in enumerate(batches):
        table.upsert(rows(spark, **changes), batch_id)
        expected |= changes
        assert content(table) == sorted(expected.items())
        latest_version_types.append(max(tmp_path.iterdir()).name.rpartition("-")[2])
    assert latest_version_types[::2] == [
        "full",
        "gathered",
        "gathered",
        "parts" if part else "full",
    ]


def test_minor_compaction_does_not_duplicate_rows_in_keyless_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, max_changes=2)
    table.upsert(spark.range(1000).selectExpr("string(id) AS name", "0L AS value"), 0)
    for batch_id in range(1, 6):
        table.upsert(rows(spark, a=batch_id), batch_id)
    assert len(list(tmp_path.glob("*-gathered"))) == 2
    for as_of in (1, 3, 5):
        assert collect_rows(table.read(as_of=as_of).filter("name = 'a'"), "value") == [
            (n,) for n in range(1, as_of + 1)
        ]


@pytest.mark.parametrize("size", [100_000, 400_000])
def test_pushdown_filter_bounds_scanned_rows_regardless_of_table_size(
    spark, tmp_path, size
):
    def to_records(ids_df):
        return ids_df.selectExpr(
            "format_string('user %06d', id) AS name", "id AS value"
        )

    table = VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["name"], sorted_by=["name"]
    )
    table.replace(to_records(spark.range(size)), 0)
    lookup_ids = range(0, size, size // 200)
    matched_df = table.read().filter(
        build_pushdown_filter(to_records(spark.range(0, size, lookup_ids.step)), "name")
    )
    assert sorted(row.value for row in matched_df.collect()) == list(lookup_ids)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 128 * len(lookup_ids)


@pytest.mark.parametrize("count", [0, 1, 20_000, 20_001])
def test_pushdown_filter_keeps_all_matches_for_any_key_count(spark, tmp_path, count):
    df = spark.range(25_000).selectExpr("concat('it\\'s ü', id) AS name", "id AS value")
    table = VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["name"], sorted_by=["name"]
    )
    table.replace(df, 0)
    predicate = f"value < {count}"
    assert (
        table.read()
        .filter(build_pushdown_filter(df.filter(predicate), "name"))
        .filter(predicate)
        .count()
        == count
    )
