"""Ingestion bookkeeping: file fingerprints, extract-or-skip decisions, the batch ledger, raw landing,
extraction reports and raw JSON envelopes.

The ledger is a table with one row per successful load (source, table_name, batch_id, signature, size,
row_count, extracted_at, path); "the latest state" of a table is its newest ledger row.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from mpilake.operators.tables import one_per_key, register

log = logging.getLogger(__name__)

LEDGER_SCHEMA = StructType([
    StructField("source", StringType()), StructField("table_name", StringType()), StructField("batch_id", StringType()),
    StructField("signature", StringType()), StructField("size", LongType()), StructField("row_count", LongType()),
    StructField("extracted_at", TimestampType()), StructField("path", StringType()),
])

LEDGER_KEEP = 50

_FINGERPRINT_SCHEMA = "path string, sha256 string, size bigint, mtime timestamp"


def _hash_files(batches):
    import hashlib

    import pyarrow.fs as pafs

    for pdf in batches:
        digests = []
        for p in pdf["path"]:
            fs, inner = pafs.FileSystem.from_uri(p if "://" in p else p.replace("file:", "file://", 1))
            h = hashlib.sha256()
            with fs.open_input_stream(inner) as f:
                while True:
                    chunk = f.read(1 << 22)
                    if not chunk:
                        break
                    h.update(chunk)
            digests.append(h.hexdigest())
        yield pdf.assign(sha256=digests)[["path", "sha256", "size", "mtime"]]


# Ship the hashing task's code by value, so Python workers need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def file_fingerprint(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per file: path, SHA-256 of the whole content, size in bytes and modification time.

    Files are listed by the binary-file source without reading their content; each file is then streamed
    through SHA-256 in chunks inside a task, so files of any size are hashed whole and in parallel.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select(
        "path", F.col("length").alias("size"), F.col("modificationTime").alias("mtime")
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return listing.repartition(n, "path").mapInPandas(_hash_files, _FINGERPRINT_SCHEMA)


def table_signature(spark: SparkSession, path: str) -> tuple[str | None, int | None]:
    """(signature, size in bytes) of a table that is one file or a folder of files at any depth.

    A single file's signature is its own SHA-256. Several files are signed by the sums of their digests' words, so
    tasks add up their own files first, and neither order nor names of files matter. A table whose files cannot be
    read has no signature (None, None); it then never counts as unchanged.
    """
    words = [F.sum(F.conv(F.substring("sha256", at, 8), 16, 10).cast("long")) for at in range(1, 65, 8)]
    files = F.count("sha256")
    signature = F.when(files == 1, F.max("sha256")).when(files > 1, F.sha2(F.concat_ws(",", files, *words), 256))
    try:
        row = file_fingerprint(spark, [path]).agg(signature.alias("signature"), F.sum("size").alias("size")).first()
    except Exception as exc:  # extraction opens the table next and reports what is wrong with it
        log.warning("no signature for %s: %s", path, exc)
        return None, None
    return row["signature"], row["size"]


def latest_ledger(ledger: DataFrame) -> DataFrame:
    """Newest ledger row per (source, table_name) by extracted_at, ties by larger batch_id."""
    newest = ledger.groupBy("source", "table_name").agg(
        F.max(F.struct("extracted_at", "batch_id", "signature", "size", "row_count", "path")).alias("l")
    )
    return newest.select("source", "table_name", *[F.col(f"l.{c}").alias(c) for c in ["batch_id", "signature", "size", "row_count", "extracted_at", "path"]])


def incremental_ingest(fingerprints: DataFrame, ledger: DataFrame, run_mode: str | None, config_modes: DataFrame) -> DataFrame:
    """Extract or skip per (source, table_name), first rule that applies: config full, run mode full or
    since (the run mode defaults to full), no ledger row (initial), same signature (unchanged), else changed.

    ``fingerprints``: source, table_name, signature. ``config_modes``: source, mode.
    """
    mode = (run_mode or "full").lower()
    last = latest_ledger(ledger).select("source", "table_name", F.col("signature").alias("_last"))
    rows = fingerprints.join(config_modes.select("source", F.lower("mode").alias("_cfg")), "source", "left").join(
        last, ["source", "table_name"], "left"
    )
    reason = F.when(F.col("_cfg") == "full", F.lit("config:full"))
    if mode in ("full", "since"):
        reason = reason.otherwise(F.lit(f"pipeline:{mode}"))
    else:
        reason = reason.when(F.col("_last").isNull(), F.lit("initial")).when(
            F.col("_last") == F.col("signature"), F.lit("unchanged")
        ).otherwise(F.lit("changed"))
    return rows.select("source", "table_name", (reason != "unchanged").alias("extract"), reason.alias("reason"))


def update_ledger(ledger: DataFrame, results: DataFrame, keep: int = LEDGER_KEEP) -> DataFrame:
    """Ledger after a run: successful loads appended, then the newest ``keep`` batches kept per table.

    ``results``: source, table_name, batch_id, signature, size, row_count, extracted_at, path, success.
    """
    added = results.where(F.col("success")).select(*LEDGER_SCHEMA.fieldNames())
    rows = ledger.select(*LEDGER_SCHEMA.fieldNames()).unionByName(added)
    w = Window.partitionBy("source", "table_name").orderBy(F.col("extracted_at").desc(), F.col("batch_id").desc())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= keep).drop("_n")


def source_freshness(ledger: DataFrame) -> DataFrame:
    """Per source: tables with a ledger row, the latest extraction time, its table and its row count."""
    return ledger.groupBy("source").agg(
        F.count_distinct("table_name").cast("long").alias("n_tables"),
        F.max(F.struct("extracted_at", "batch_id", "table_name", "row_count")).alias("l"),
    ).select(
        "source", "n_tables", F.col("l.extracted_at").alias("last_extracted_at"), F.col("l.table_name").alias("last_table"),
        F.col("l.row_count").cast("long").alias("last_row_count"),
    )


def land_tables(spark: SparkSession, tables: dict[tuple[str, str], Callable[[], DataFrame]], raw_root: str,
                catalog: bool = True) -> list[dict]:
    """Write each (source, table) whole to ``raw_root/<source>/<table>`` as Parquet (overwrite) and register
    it in the catalog as ``<source>.<table>``.

    Tables are given as functions that open them, called one by one: a table that cannot be opened, read or
    written is reported with its error and the others still land.
    """
    out = []
    for (source, table), open_table in tables.items():
        path = f"{raw_root.rstrip('/')}/{source}/{table}"
        try:
            open_table().write.mode("overwrite").parquet(path)
            n = spark.read.parquet(path).count()
            if catalog:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{source}`")
                register(spark, f"`{source}`.`{table}`", path)
            out.append({"source": source, "table_name": table, "row_count": n, "status": "ok", "path": path, "error": None})
        except Exception as exc:  # one table's failure must not stop the others
            out.append({"source": source, "table_name": table, "row_count": None, "status": "error", "path": path, "error": str(exc)})
    return out


def landing_frame(spark: SparkSession, landed: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["source"], r["table_name"], r["row_count"], r["status"]) for r in landed],
        "source string, table_name string, row_count bigint, status string",
    )


def extract_report(spark: SparkSession, landed: list[dict], sample_rows: int = 5) -> DataFrame:
    """Per table: column count, row count, schema text, a few sample rows as JSON, and the path where it landed
    (in this run, or in an earlier one if it was skipped), or the error of a failed table."""
    rows = []
    for r in landed:
        if r["status"] == "error":
            rows.append((r["source"], r["table_name"], None, None, None, None, r["error"], "error"))
            continue
        df = spark.read.parquet(r["path"])
        schema_text = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        sample = "[" + ",".join(df.limit(sample_rows).toJSON().collect()) + "]"
        rows.append((r["source"], r["table_name"], len(df.columns), r["row_count"], schema_text, sample, r["path"], r["status"]))
    return spark.createDataFrame(
        rows,
        "source string, table_name string, column_count int, row_count bigint, schema_text string, sample string, path string, status string",
    )


def raw_envelope(df: DataFrame, source_system: str, id_col: str, source_file: str, extracted_at: dt.datetime | None = None) -> DataFrame:
    """Each register row kept whole as JSON (non-null columns, values as text) beside its source keys; one
    row per non-empty trimmed id (which of several differing rows is kept is left to the engine)."""
    ts = extracted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    payload = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns]))
    rows = df.select(
        F.lit(source_system).alias("source_system"),
        F.trim(F.col(id_col).cast("string")).alias("source_patient_id"),
        F.lit(source_file).alias("source_file"),
        payload.alias("payload"),
        F.lit(ts).cast("timestamp").alias("extracted_at"),
    )
    kept = rows.where(F.col("source_patient_id").isNotNull() & (F.col("source_patient_id") != ""))
    return one_per_key(kept, ["source_system", "source_patient_id"])
