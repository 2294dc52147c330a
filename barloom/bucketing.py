"""Storage layout of a table's *base*: the single large load, such as a copy of the history, that later loads update.

A base is a bucketed Spark table. Rows are hashed on the full key, so a high-volume instrument is spread across all
buckets, and a join on the key shuffles only the changes. Spark reads bucketing metadata only from its catalog, so a
marker file in the directory records the bucket spec, and a session whose catalog lacks the table registers it again.
The files remain plain Parquet for other readers. Monthly row counts for each series are stored alongside them.
"""

from __future__ import annotations

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barloom.files import leave_marker, list_file_names

MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_bucketed_base(
    rows: DataFrame, path: str, key: list[str], **options: str | bool
) -> None:
    """Write rows to a new directory, partitioned by ``month``, with one bucket per shuffle partition.

    No ``_SUCCESS`` marker is written. Repartition the rows by key first, or every task writes a file to every bucket.
    """
    spark = rows.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marker = "-".join(["_BUCKETS", uuid4().hex, str(num_buckets), *key])
    (
        rows.write.partitionBy("month")
        .bucketBy(num_buckets, *key)
        .sortBy(*key)
        .options(path=path, **options, **{MARK_SUCCESS_CONF: False})
        .saveAsTable(_catalog_table_name(path, marker), "parquet")
    )
    counts_df = (
        spark.read.schema(rows.schema).parquet(path).groupBy(*key[:-1], "month").count()
    )
    counts_df.write.parquet(f"{path}/_summary/months")
    leave_marker(spark, f"{path}/{marker}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Read the ``schema`` columns of a base, with nulls for missing columns. Return None if it has no bucketed rows."""
    file_names = list_file_names(spark, f"{path}/*")
    marker = next(
        (file_name for file_name in file_names if file_name.startswith("_BUCKETS")),
        None,
    )
    if not marker or not any(
        file_name.startswith("month=") for file_name in file_names
    ):
        return None
    table_name = _catalog_table_name(path, marker)
    if not spark.catalog.tableExists(table_name):
        _, _, num_buckets, *key = marker.split("-")
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({spark.read.parquet(path).schema.toDDL()}) USING parquet "
            f"PARTITIONED BY (month) CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        spark.catalog.recoverPartitions(table_name)
    df = spark.table(table_name)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*schema.names)


def read_monthly_counts(
    spark: SparkSession, path: str, series_fields: str
) -> DataFrame | None:
    """Read a base's row ``count`` per ``month`` and series (the key minus its last column), or None for other loads."""
    if not list_file_names(spark, f"{path}/_summary/months"):
        return None
    return spark.read.schema(f"{series_fields}, month date, count bigint").parquet(
        f"{path}/_summary/months"
    )


def _catalog_table_name(path: str, marker: str) -> str:
    return f"barloom_{sha256(f'{path}/{marker}'.encode()).hexdigest()[:32]}"
