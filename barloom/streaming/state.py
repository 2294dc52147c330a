"""Streaming state helpers that retain past rows so arbitrarily late data can be merged with adjacent rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from barloom.files import list_file_names
from barloom.storage import compact, resolve_load_folder


def append_to_state_table(
    df: DataFrame, table: str, key: list[str], time: str = "epoch"
) -> tuple[DataFrame, list[date]]:
    """Append a micro-batch to a table partitioned by day, and compact the table's small loads when due.

    Returns the written rows and their partition dates. A batch reads only those partitions, so the amount scanned
    does not grow with the stream's age or with how late a row arrives.
    """
    spark = df.sparkSession
    load_dir = resolve_load_folder(spark, table)
    output_df = df.withColumn("day", to_date(time))
    output_df.hint("rebalance", "day").sortWithinPartitions(
        "day", *key
    ).write.partitionBy("day").parquet(load_dir)
    compact(spark, table, key, if_due=True)

    days = [
        date.fromisoformat(name.removeprefix("day="))
        for name in list_file_names(spark, f"{load_dir}/day=[0-9]*")
    ]
    return spark.read.schema(output_df.schema).parquet(load_dir).drop("day"), days


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session for stateful streaming with the same configuration but one state store partition per core.

    Every micro-batch commits every state partition, and the partition count cannot change after the query first starts.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if name.startswith("spark.barloom.") or session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return session
