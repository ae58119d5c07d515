"""Readers for source registers, lake tables and relational sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType


def _file_name():
    return F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)


def register_scan(spark: SparkSession, path: str, source_system: str, fmt: str = "csv") -> DataFrame:
    """Read a register export as all-text rows tagged with ``source_system`` and the file's base name.

    CSV is read with a header and no type inference; other formats have every column cast to text (integers
    in decimal, NULL kept). Rows are neither trimmed nor deduplicated. A missing path raises.
    """
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    cols = [F.col(c).cast("string").alias(c) for c in df.columns]
    return df.select(*cols, F.lit(source_system).alias("source_system"), _file_name().alias("source_file"))


def soften_types(df: DataFrame) -> DataFrame:
    """Cast binary and decimal columns to text, for readers that cannot convert them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (BinaryType, DecimalType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def lake_scan(spark: SparkSession, table: str, source: str | None = None, path: str | None = None, soften: bool = False) -> DataFrame:
    """Open a lake table: ``source.table`` in the catalog, then ``table``, then a Parquet path with merged
    file schemas. With ``soften`` binary and decimal columns come back as text."""
    df = None
    names = ([f"{source}.{table}"] if source else []) + [table]
    for name in names:
        try:
            if spark.catalog.tableExists(name):
                df = spark.table(name)
                break
        except Exception:
            continue
    if df is None:
        if path is None:
            raise ValueError(f"table {table!r} not found in the catalog and no path given")
        df = spark.read.option("mergeSchema", True).parquet(path)
    return soften_types(df) if soften else df


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None, num_partitions: int = 8,
              fetch_size: int = 10_000, properties: dict | None = None) -> DataFrame:
    """Copy a relational table whole, with its column types, reading partitions in parallel.

    With ``partition_column`` (numeric), its bounds are read first and the table is split into
    ``num_partitions`` ranges; an empty table keeps its schema.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.load()
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**(properties or {}))
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .load().first()
    )
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column).option("lowerBound", int(bounds["lo"]))
        .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", num_partitions).load()
    )


def source_catalog(catalog: DataFrame, foreign_keys: DataFrame, main_table: str, configured: list[str]) -> DataFrame:
    """Tables to extract: configured ones, the main table, and tables the main table references (one hop).

    ``catalog`` has (table_name, column_name); ``foreign_keys`` has (table_name, referenced_table).
    Returns table_name, reason (first of configured, main, referenced) and n_columns (0 if not in the catalog).
    """
    spark = catalog.sparkSession
    wanted = [(t, 0) for t in configured] + [(main_table, 1)]
    chosen = spark.createDataFrame(wanted, "table_name string, prio int")
    refs = foreign_keys.where(F.col("table_name") == main_table).select(F.col("referenced_table").alias("table_name")).withColumn("prio", F.lit(2))
    picks = chosen.unionByName(refs).groupBy("table_name").agg(F.min("prio").alias("prio"))
    sizes = catalog.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    reason = F.when(F.col("prio") == 0, "configured").when(F.col("prio") == 1, "main").otherwise("referenced")
    return picks.join(sizes, "table_name", "left").select(
        "table_name", reason.alias("reason"), F.coalesce("n", F.lit(0)).cast("int").alias("n_columns")
    )
