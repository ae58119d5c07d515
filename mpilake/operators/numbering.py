"""Dense, gap-free numbering of rows in a global order without a single-partition window.

The rows are range-partitioned on the order columns and materialised, each partition's size is counted
(one number per partition reaches the driver), and every row gets its rank inside its partition plus the
sizes of all earlier partitions. The offsets table has one row per partition, so broadcasting it is safe.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mpilake.session import checkpoint_root


def dense_number(df: DataFrame, order_cols: list[str], out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... following ``order_cols`` (which must identify rows uniquely)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialise the range partitioning once: the bounds come from a sample, so counting and numbering
    # must see the same partitions.
    parted = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = {r["_part"]: r["n"] for r in parted.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(counts)
    starts = [0, *accumulate(counts[p] for p in parts)][:-1]
    offsets = spark.createDataFrame(
        [(int(p), int(s)) for p, s in zip(parts, starts)],
        StructType([StructField("_part", LongType()), StructField("_offset", LongType())]),
    ).withColumn("_part", F.col("_part").cast("int"))
    w = Window.partitionBy("_part").orderBy(*order_cols)
    numbered = parted.join(F.broadcast(offsets), "_part").withColumn(out_col, F.row_number().over(w) + F.col("_offset"))
    return numbered.drop("_part", "_offset")


def master_id(number_col) -> F.Column:
    """'PAT-' + the number zero-padded to at least four digits, never truncated."""
    c = F.col(number_col) if isinstance(number_col, str) else number_col
    return F.format_string("PAT-%04d", c.cast("long"))
