"""Tests for keyed tables in Parquet and in a database: upserts, deletes, failed and retried writes, and compaction."""

from __future__ import annotations

import random
from datetime import date
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import add_months, col, floor, lit, raise_error, when

from barloom import storage
from barloom.plans import upserts
from barloom.sources.schemas import PREMIUM_SCHEMA, PREMIUM_KEY
from barloom.storage import (
    compact,
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
)
from tests.support import minute

LABELS_SCHEMA = "id bigint, label string"


@pytest.fixture
def table(out_dir):
    return f"{out_dir}/labels"


@pytest.fixture
def write(spark, table):
    """Return a function that writes a dict as the table's next load. The label "gone" marks its key as deleted."""

    def write_load(labels, run=None):
        df = spark.createDataFrame(list(labels.items()), LABELS_SCHEMA).withColumn(
            "deleted", col("label") == "gone"
        )
        df.write.mode("ignore").parquet(resolve_load_folder(spark, table, run))

    return write_load


@pytest.fixture
def read(spark, table):
    """Return a function that reads the table's current rows."""
    return lambda: read_current_rows(spark, table, LABELS_SCHEMA, ["id"])


def content(df) -> dict:
    """Collect the rows into an id-to-label dict, asserting that there are no duplicate keys."""
    rows = df.collect()
    assert len(rows) == len({row.id for row in rows})
    return {row.id: row.label for row in rows}


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a SparkSession stub with only the attributes that ``ensure_checkpoint_dir`` uses."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert ensure_checkpoint_dir(cluster_session) == "hdfs:///shared"
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"
    local_session = make_stub_session("local[2]", {})
    assert ensure_checkpoint_dir(local_session) == ensure_checkpoint_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_stub_session("yarn", {}))


def test_checkpoints_use_configured_dir(spark):
    assert ensure_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert ensure_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_table_is_empty_before_first_write(read):
    assert read().dtypes == [("id", "bigint"), ("label", "string")]
    assert content(read()) == {}


def test_upsert_overwrites_with_nulls_and_is_idempotent(write, read):
    write({1: "a", 2: "b"})
    for _ in range(2):
        write({2: None, 3: "d"})
        assert content(read()) == {1: "a", 2: None, 3: "d"}


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_merge_result_is_independent_of_broadcast_threshold(
    write, read, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    write({1: "a", 2: "b"})
    write({})
    assert content(read()) == {1: "a", 2: "b"}
    write({2: "c", 5: "d"})
    assert content(read()) == {1: "a", 2: "c", 5: "d"}


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_only_changed_month_partitions_are_shuffled(spark, table, read, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    stored = dict.fromkeys(range(120), "old")
    changes = {3: "new", 4: "gone", 125: "new"}
    month = add_months(lit(date(2023, 1, 1)), floor(col("id") / 10).cast("int"))
    for labels in (stored, changes):
        df = spark.createDataFrame(list(labels.items()), LABELS_SCHEMA)
        df = df.withColumns({"deleted": col("label") == "gone", "month": month})
        df.write.partitionBy("month").parquet(resolve_load_folder(spark, table))
    merged_df = read()
    expected = {
        key: label for key, label in (stored | changes).items() if label != "gone"
    }
    assert content(merged_df) == expected
    assert count_shuffled_rows(
        merged_df._jdf.queryExecution().executedPlan()
    ) == 10 + len(changes)


def test_unpartitioned_load_can_update_any_month_partition(spark, table, write, read):
    df = spark.createDataFrame(
        [(1, "a", date(2023, 1, 1)), (2, "b", date(2023, 2, 1))],
        f"{LABELS_SCHEMA}, month date",
    )
    df.write.partitionBy("month").parquet(resolve_load_folder(spark, table))
    write({2: "c"})
    assert content(read()) == {1: "a", 2: "c"}


def test_reads_are_snapshot_isolated(spark, table, write, read):
    write({1: "a", 2: "b"})
    before_df = read()
    write({1: "gone"})
    compact(spark, table, ["id"])
    assert content(before_df) == {1: "a", 2: "b"} and content(read()) == {2: "b"}


def test_failed_write_is_not_visible_and_can_be_retried(spark, table, write, read):
    write({1: "a", 2: "b"})
    failing_label = when(col("id") < 99, "x").otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        spark.range(100, numPartitions=4).withColumn(
            "label", failing_label
        ).write.parquet(resolve_load_folder(spark, table, "load-2"))
    assert content(read()) == {1: "a", 2: "b"}
    write({2: "c"}, "load-2")
    assert content(read()) == {1: "a", 2: "c"}


def test_unfinished_load_is_ignored_and_its_dir_is_not_reused(
    spark, table, write, read
):
    write({1: "a", 2: "b"})
    unfinished_dir = resolve_load_folder(spark, table, "load-2")
    partial_df = spark.createDataFrame([(1, "half")], LABELS_SCHEMA)
    partial_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(unfinished_dir)
    assert (
        content(read()) == {1: "a", 2: "b"}
        and resolve_load_folder(spark, table, "load-2") != unfinished_dir
    )


def test_success_marker_is_written_even_if_disabled_in_session(write, read, configure):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    write({1: "a"})
    assert content(read()) == {1: "a"}


def test_named_run_is_idempotent_after_later_writes(spark, table, write, read):
    write({1: "first"}, "run-1")
    write({1: "second"}, "run-2")
    compact(spark, table, ["id"])
    write({1: "again"}, "run-1")
    assert content(spark.read.parquet(resolve_load_folder(spark, table, "run-1"))) == {
        1: "first"
    }
    assert content(read()) == {1: "second"}
    with pytest.raises(ValueError):
        write({1: "x"}, "../elsewhere")


def test_compaction_preserves_content_across_random_changes(spark, table, write, read):
    rng, expected = random.Random(9), {}
    for step in range(12):
        changes = {
            key: rng.choice(["gone", f"step {step}"]) for key in rng.sample(range(8), 3)
        }
        write(changes)
        expected = {
            key: label for key, label in (expected | changes).items() if label != "gone"
        }
        if step % 5 == 4:
            loads = list_finished_loads(spark, table)
            assert (
                compact(spark, table, ["id"]) == loads
                and len(list_finished_loads(spark, table)) == 1
            )
        assert content(read()) == expected
    assert content(read().filter(col("id") < 4)) == {
        key: expected[key] for key in expected if key < 4
    }


@pytest.mark.parametrize(
    "spare, counts", [(0, [1, 2, 2, 3, 2, 3, 3, 4, 2]), (1, [1, 2, 3, 3, 4, 3])]
)
def test_compaction_if_due_limits_load_count_and_preserves_deletes(
    spark, table, write, read, monkeypatch, spare, counts
):
    monkeypatch.setattr(storage, "LOADS_PER_SNAPSHOT", 2)
    load_counts = []
    for step in range(len(counts)):
        write({step: "new", step - 4: "gone"})
        compact(spark, table, ["id"], if_due=True, spare=spare)
        expected = {key: "new" for key in range(max(step - 3, 0), step + 1)}
        assert content(read()) == expected
        load_counts.append(len(list_finished_loads(spark, table)))
    assert load_counts == counts


def test_small_batches_do_not_rewrite_large_load(
    spark, table, write, read, monkeypatch
):
    monkeypatch.setattr(storage, "LOADS_PER_SNAPSHOT", 2)
    monkeypatch.setattr(storage, "LARGE_LOAD_BYTES", 20_000)
    rng, expected = random.Random(3), {}

    def write_and_compact(*labels):
        for label in labels:
            expected[len(expected)] = label
            write({len(expected) - 1: label})
            compact(spark, table, ["id"], if_due=True)
        return list_finished_loads(spark, table)

    large_load = write_and_compact("small", rng.randbytes(50_000).hex())[-1]
    loads = write_and_compact(*["small"] * 3)
    assert large_load in loads and len(loads) == 4
    assert large_load not in write_and_compact(
        rng.randbytes(30_000).hex(), rng.randbytes(30_000).hex(), "small"
    )
    assert content(read()) == expected


def test_compaction_preserves_concurrently_written_load(
    spark, table, write, read, monkeypatch
):
    write({1: "a"})
    write({2: "b"})
    original_parquet = DataFrameWriter.parquet

    def write_with_concurrent_load(writer, path):
        if "snapshot" in path.rpartition("/")[2]:
            write({1: "meanwhile"})
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_load)
    compact(spark, table, ["id"])
    assert content(read()) == {1: "meanwhile", 2: "b"}


def test_upserts_rows_into_sql_table(spark, tmp_path, monkeypatch):
    db_path = str(tmp_path / "results.duckdb")

    def upsert(values, replace=True):
        df = spark.createDataFrame(
            [(1, 2, "1H", minute(offset), value) for offset, value in values.items()],
            PREMIUM_SCHEMA,
        )
        options = {"replace": replace, "connections": 1, "placeholder": "?"}
        return upserts.upsert_into_database(
            df, lambda: duckdb.connect(db_path), "premiums", PREMIUM_KEY, **options
        )

    monkeypatch.setattr(upserts, "PARAMETERS_PER_STATEMENT", 10)
    with duckdb.connect(db_path) as connection:
        columns = PREMIUM_SCHEMA.replace("timestamp_ntz", "timestamp")
        connection.execute(
            f"CREATE TABLE premiums ({columns}, PRIMARY KEY ({', '.join(PREMIUM_KEY)}))"
        )
    assert upsert({0: 0.1, 60: 0.2, 120: 0.3}) == 3
    upsert({60: None, 180: 0.4})
    upsert({0: 9.0, 240: 0.5}, replace=False)
    with duckdb.connect(db_path) as connection:
        stored = dict(
            connection.execute("SELECT epoch, premium_index FROM premiums").fetchall()
        )
    assert stored == {
        minute(0): 0.1,
        minute(60): None,
        minute(120): 0.3,
        minute(180): 0.4,
        minute(240): 0.5,
    }
