"""Test helpers for building small tables, querying DuckDB and comparing rows."""

from __future__ import annotations

import math
import os
import shutil
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import tables
from barloom.sources import schemas
from barloom.storage import compact, list_expired_loads, list_finished_loads

INPUT_TABLES = {
    "exchanges": schemas.EXCHANGES_SCHEMA,
    "instruments": schemas.INSTRUMENTS_SCHEMA,
    "vpin_sizes": schemas.BUCKET_SIZES_SCHEMA,
    "ohlcvt": schemas.HISTORY_SCHEMA,
    "vpin_ohlcv": schemas.BUCKETS,
    "feed_bars": schemas.FEED_SCHEMA,
    "ticks": schemas.TICKS_SCHEMA,
    "bar_edits": schemas.EDITS_SCHEMA,
    "dump_lines": schemas.LINES_SCHEMA,
    "load_lines": schemas.LINES_SCHEMA,
    "run_requests": schemas.REQUESTS_SCHEMA,
}

# DST starts two hours later in the test session's time zone, which must not affect any result.
START = datetime(2024, 3, 10)


def sample_tables_dir(scale: str) -> str:
    """Return the directory of the sample tables for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after ``START``."""
    return START + timedelta(minutes=number)


def write_market(data_dir: Path, **rows: list[tuple]) -> str:
    """Write the input tables as Parquet from tuples passed by table name. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, ddl in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def corrupt_files(directory: str, *patterns: str) -> None:
    """Overwrite the matching files with invalid content, so that any read that opens one fails."""
    paths = [path for pattern in patterns for path in Path(directory).glob(pattern)]
    assert paths
    for path in paths:
        path.write_bytes(b"spoilt")


def read_latest_load(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest finished load of a table, such as the last run's report."""
    return spark.read.parquet(list_finished_loads(spark, table)[-1])


@contextmanager
def stopped_before_writing(table: str, load: int = 1) -> Iterator[None]:
    """Inject and expect a failure just before the enclosed job writes the given load of a table."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        if f"/{table}/load={load:010d}" in path:
            raise RuntimeError("stopped")
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        monkeypatch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


@contextmanager
def stopped_after_write(number: int) -> Iterator[None]:
    """Inject and expect a failure once the enclosed job commits ``number`` writes to the bar and result tables."""
    original_leave_marker = tables.leave_marker
    success_markers = []

    def mark_then_maybe_fail(spark: SparkSession, path: str, *text: str) -> None:
        original_leave_marker(spark, path, *text)
        success_markers.extend([path] * path.endswith("_SUCCESS"))
        if len(success_markers) == number:
            raise InterruptedError("stopped")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(tables, "leave_marker", mark_then_maybe_fail)
        yield


def apply_retention(
    spark: SparkSession, table: str, key_columns: list[str]
) -> list[str]:
    """Compact a table created by the test, delete its expired loads and return their paths."""
    compact(spark, table, key_columns)
    expired_loads = list_expired_loads(spark, table)
    for load in expired_loads:
        shutil.rmtree(load)
    return expired_loads


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Sum a metric over the matching physical plan nodes. ``df`` must already have run with AQE disabled."""

    def sum_subtree(plan) -> int:
        node_metric = plan.metrics().get(metric)
        children = plan.children()
        child_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            node_metric.get().value()
            if plan.nodeName().startswith(node_prefix) and node_metric.isDefined()
            else 0
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows that the enclosed jobs ``read`` from files and ``shuffled``, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    totals = Counter()

    def iter_stages_newest_first() -> Iterator:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield totals
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, iter_stages_newest_first()
    ):
        totals.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def make_bar(instrument: int | None, offset: float, value: float | None = 1.0) -> tuple:
    """Build a history row starting ``offset`` minutes after ``START``, with all OHLCV fields set to ``value``."""
    return (instrument, minute(offset), *[value] * 5, 1)


def message(
    msg_id: int, symbol: str, offset: float, value: float | None = 1.0
) -> tuple:
    """Build a feed message for a ``make_bar`` bar, received at the bar's end time."""
    return (msg_id, symbol, *make_bar(None, offset, value)[1:], minute(offset + 1))


def sql_rows(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def sql_frame(data_dir: str, query: str) -> pd.DataFrame:
    """Return the result of ``sql_rows`` as a pandas DataFrame."""
    return pd.DataFrame(sql_rows(data_dir, query))


def expected_message_fields(bar: dict) -> list[tuple]:
    """Return the expected (name, value) pairs of a bar's JSON message, in order."""
    key_fields = [
        ("Instrument", bar["instrument"]),
        ("Epoch", bar["epoch"].isoformat(timespec="seconds") + "Z"),
    ]
    return key_fields + [(name.capitalize(), bar[name]) for name in schemas.VALUES]


def collect_rows(result) -> list[dict]:
    """Convert a Spark or pandas DataFrame to a list of dicts. Lists are returned unchanged."""
    if isinstance(result, list):
        return result
    if isinstance(result, pd.DataFrame):
        return result.astype(object).where(result.notna(), None).to_dict("records")
    return result.toArrow().to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _sort_key(row: dict) -> list:
    """Sort by exact values first, so that floating-point error cannot reorder rows that have a key."""
    exact_values = [
        str(value)
        for value in row.values()
        if value is not None and not isinstance(value, (float, list))
    ]
    return [
        exact_values,
        [
            (value is None, value if isinstance(value, float) else 0)
            for value in row.values()
        ],
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
