"""Test that loads are compressed below the raw size of their doubles and round-trip losslessly."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, rand

from barloom.files import folder_bytes
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    FFD_KEY,
    HISTORY_KEY,
    IMF_COLUMNS,
)
from barloom.storage import read_current_rows
from barloom.tables import write_load
from tests.support import assert_same_rows, minute

ROW_COUNT = 20_000


@pytest.mark.parametrize("bulk", [False, True])
@pytest.mark.parametrize(
    "key, names", [(HISTORY_KEY, BAR_DOUBLE_COLUMNS), (FFD_KEY, IMF_COLUMNS)]
)
def test_high_cardinality_doubles_are_compressed_losslessly(
    spark, out_dir, configure, key, names, bulk
):
    configure("spark.sql.shuffle.partitions", "1")
    df = spark.range(ROW_COUNT, numPartitions=1).select(
        lit(1).cast("bigint").alias("instrument"),
        lit("1Min").alias("resolution"),
        lit(0.3).cast("decimal(6,4)").alias("fdim"),
        (
            lit(str(minute(0))).cast("timestamp_ntz")
            + col("id").cast("interval minute")
        ).alias("epoch"),
        *((100 + rand(seed)).alias(name) for seed, name in enumerate(names)),
    )
    df = df.select(*key, *names)

    load_path = write_load(df, out_dir, key, bulk=bulk)
    assert folder_bytes(spark, load_path) < 8 * len(names) * ROW_COUNT
    assert_same_rows(
        read_current_rows(spark, out_dir, df.schema.toDDL(), key), df, tolerance=0
    )
