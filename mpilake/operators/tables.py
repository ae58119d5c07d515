"""Versioned Parquet tables with idempotent publish, first-write-wins inserts and last-write-wins upserts.

A table is a folder of numbered versions (``v00000001``, ...). A write always creates the next version and a
version counts only once Spark's job commit has written its ``_SUCCESS`` marker, so a reader sees either the
old or the new version, never half of one. Because the current version is never overwritten in place, a
table can be rebuilt from itself without a staging copy. Rows that are only added get a folder of their own
(``v00000002-added``), which belongs to the version before it, so an insert writes just the new rows.

A table may also be kept in parts: hash buckets of its key, or the values of a column such as a month. A version
(``version=00000003``) then holds only the parts that changed, and the file ``_parts`` in it lists the folders of all
parts, most of them in earlier versions. It counts once that file is there.
Old versions are left for the owner's retention policy; nothing here deletes data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_ADDED = "-added"
_PARTED, _PARTS = "version=", "_parts"

# Rows of a hash bucket when a table is first dealt to buckets, and the fewest buckets.
BUCKET_ROWS, MIN_BUCKETS = 2_000_000, 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """True for one existing file; a folder, a pattern or a missing path is none."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _number(name: str) -> int | None:
    """The number of a version folder."""
    digits = name.removesuffix(_ADDED).removeprefix(_PARTED).removeprefix("v")
    return int(digits) if digits.isdigit() else None


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a table, added rows and changed parts included, oldest first."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        marker = _PARTS if name.startswith(_PARTED) else "_SUCCESS"
        if st.isDirectory() and _number(name) is not None and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
            out.append(name)
    return sorted(out, key=_number)


def current_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders that make up the current version: the last whole one, or all parts, and the rows added since."""
    paths: list[str] = []
    for name in committed_versions(spark, root):
        if name.startswith(_PARTED):
            fs, _, jvm = _fs(spark, root)
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}", _PARTS))
            try:
                listed = bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
            paths = [f"{root.rstrip('/')}/{part}" for part in listed.splitlines()]
        else:
            paths = (paths if name.endswith(_ADDED) else []) + [f"{root.rstrip('/')}/{name}"]
    return paths


def _is_part(path: str) -> bool:
    return path.rsplit("/", 2)[-2].startswith(_PARTED)


def read_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a table in parts, with the column it is divided by and the ``version`` each part is from.

    None if the current version is not wholly in parts. Filters on both columns prune folders.
    """
    paths = current_paths(spark, root)
    if not paths or not all(map(_is_part, paths)):
        return None
    return spark.read.option("basePath", root).parquet(*paths)


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The committed current version, or an empty frame of ``schema`` (None when neither exists)."""
    return read_version(spark, root, current_paths(spark, root), schema)


def read_version(spark: SparkSession, root: str, paths: list[str], schema=None) -> DataFrame | None:
    """What ``read_current`` gave when ``current_paths`` were these."""
    parts, others = [p for p in paths if _is_part(p)], [p for p in paths if not _is_part(p)]
    frames = [spark.read.option("basePath", root).parquet(*parts).drop("version", "bucket")] if parts else []
    frames += [spark.read.parquet(*others)] if others else []
    if frames:
        return reduce(DataFrame.unionByName, frames)
    if schema is not None:
        return spark.createDataFrame([], schema)
    return None


def _next_number(spark: SparkSession, root: str) -> int:
    fs, hpath, _ = _fs(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return max((_number(name) or 0 for name in names), default=0) + 1


def _next_version(spark: SparkSession, root: str) -> str:
    return f"{root.rstrip('/')}/v{_next_number(spark, root):08d}"


def replace_parts(df: DataFrame, root: str, by: str, replaced: list[str | None] | None = None) -> None:
    """Write ``df``, divided by its column ``by``, in place of the parts with the ``replaced`` values (None: of all).

    A replaced part without new rows is gone. The files of all other parts stay as they are. ``df`` may only have rows
    of replaced parts.
    """
    spark = df.sparkSession
    version = f"{_PARTED}{_next_number(spark, root):08d}"
    former = [] if replaced is None else [p[len(root.rstrip("/")) + 1 :] for p in current_paths(spark, root)]
    if not all(_is_part(f"/{p}") for p in former):
        raise ValueError(f"the table at {root} is not in parts")
    folder = f"{root.rstrip('/')}/{version}"
    df.write.mode("errorifexists").partitionBy(by).parquet(folder)
    fs, hpath, jvm = _fs(spark, folder)
    written = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    gone = {f"{by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for value in replaced or []}
    if replaced is not None and not gone.issuperset(written):
        raise ValueError(f"rows of parts that are not replaced: {sorted(set(written) - gone)}")
    parts = [p for p in former if p.rsplit("/", 1)[-1] not in gone] + [f"{version}/{name}" for name in written]
    # The list gets its name only once it is whole.
    unfinished = jvm.org.apache.hadoop.fs.Path(hpath, f"{_PARTS}_unfinished")
    stream = fs.create(unfinished, True)
    try:
        stream.write(bytearray("\n".join(sorted(parts)).encode()))
    finally:
        stream.close()
    if not fs.rename(unfinished, jvm.org.apache.hadoop.fs.Path(hpath, _PARTS)):
        raise OSError(f"could not commit {folder}")


def register(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog name at the Parquet table in ``path`` in one catalog step, so that a reader finds
    either the former table or this one."""
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")


def publish(df: DataFrame, root: str, name: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return the committed table.

    With ``name`` the table is also registered in the session catalog, pointing at the new version; with
    ``partition_by`` the version is laid out in folders by those columns, so filters on them prune files.
    """
    spark = df.sparkSession
    path = _next_version(spark, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if name is not None:
        register(spark, name, path)
    return spark.read.parquet(path)


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the smallest by the other columns. Unlike ``dropDuplicates`` the choice does not
    depend on task order, so a task recomputed after an executor loss keeps the same row."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def insert_if_absent(root: str, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Add batch rows whose key is not in the table yet (one row per new key); existing rows never change.

    Only the keys of the present table are read and only the new rows are written. After many small inserts,
    ``publish(read_current(...))`` gathers them into one whole version. For tables without ``partition_by``.
    """
    spark = batch.sparkSession
    current = read_current(spark, root, batch.schema)
    fresh = one_per_key(batch, keys).join(current.select(*keys), keys, "left_anti").select(*batch.columns)
    fresh.write.mode("errorifexists").parquet(_next_version(spark, root) + _ADDED)
    return read_current(spark, root).select(*batch.columns)


def upsert(root: str, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows whose key is in the batch by the batch row (one per key); other rows stay.

    The table is kept in hash buckets of its key. Only buckets in which the batch changes a row are written again, so a
    small batch costs what its buckets hold, and a batch that was applied before writes nothing.
    """
    spark = batch.sparkSession
    latest = one_per_key(batch, keys)
    parts = read_parts(spark, root)
    if parts is None or "bucket" not in parts.columns:
        current = read_current(spark, root, batch.schema)
        kept = current.join(latest.select(*keys), keys, "left_anti").unionByName(latest).select(*batch.columns)
        buckets = max(MIN_BUCKETS, current.count() // BUCKET_ROWS)
        replace_parts(_in_buckets(kept, keys, buckets), root, "bucket")
    else:
        # Every bucket stays listed, but for those that never had a row; the name of each gives their number.
        buckets = int(str(parts.select("bucket").first()["bucket"]).split("of")[1])
        latest = _in_buckets(latest, keys, buckets)
        # Numbers of buckets, not rows: other buckets are not even read.
        parts = parts.where(F.col("bucket").isin([r["bucket"] for r in latest.select("bucket").distinct().collect()]))
        same = [latest[c].eqNullSafe(parts[c]) for c in batch.columns]
        on = [latest["bucket"] == parts["bucket"], *same]
        touched = [r["bucket"] for r in latest.join(parts, on, "left_anti").select("bucket").distinct().collect()]
        if touched:
            inside = F.col("bucket").isin(touched)
            old = parts.where(inside).drop("version").join(latest.select(*keys), keys, "left_anti")
            replace_parts(old.unionByName(latest.where(inside)).repartition("bucket"), root, "bucket", touched)
    return read_current(spark, root).select(*batch.columns)


def _in_buckets(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Deal rows to numbered buckets by their key, such as ``3of8``."""
    bucket = F.concat(F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"), F.lit(f"of{buckets}"))
    return df.withColumn("bucket", bucket).repartition("bucket")


def jdbc_merge_load(frames: dict[str, DataFrame], url: str, keys: dict[str, list[str]], properties: dict | None = None,
                    batch_size: int = 500) -> DataFrame:
    """Load frames into database tables through a staging table and one keyed merge per table.

    Each partition is written in its own transaction with batches of ``batch_size`` rows, so a failed
    partition leaves nothing behind; the merge inserts only keys not yet present, so reloading the same rows
    changes nothing. Returns (table_name, rows_loaded).
    """
    props = dict(properties or {})
    spark = next(iter(frames.values())).sparkSession
    counts = []
    for table, df in frames.items():
        staging = f"{table}_staging"
        (df.write.format("jdbc").option("url", url).option("dbtable", staging).option("batchsize", batch_size)
         .option("isolationLevel", "READ_COMMITTED").options(**props).mode("overwrite").save())
        cols = ", ".join(df.columns)
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys[table])
        merge = (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
                 f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {on})")
        jvm = spark.sparkContext._jvm
        login = jvm.java.util.Properties()
        for k, v in props.items():
            login.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(url, login)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            stmt.executeUpdate(merge)
            conn.commit()
        finally:
            conn.close()
        counts.append((table, df.count()))
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")


# --- append-only batch logs -------------------------------------------------------------------------------


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={int(batch_id):012d}"


def committed_batches(spark: SparkSession, root: str, before: int | None = None, after: int | None = None) -> list[str]:
    """Committed batch folders of a log, oldest first (optionally only ids below ``before`` / above ``after``)."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("batch=") and name[6:].isdigit()):
            continue
        if before is not None and int(name[6:]) >= before:
            continue
        if after is not None and int(name[6:]) <= after:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)


def append_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the log's folder for ``batch_id``. A retried batch replaces its own earlier attempt, so
    replaying a micro-batch with the same rows leaves the log unchanged; other batches are never rewritten."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_batch_dir(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None, before: int | None = None,
                 after: int | None = None) -> DataFrame | None:
    """All committed batches of a log as one frame (partition columns inside batches are kept)."""
    paths = committed_batches(spark, root, before, after)
    if not paths:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.option("basePath", root).parquet(*paths).drop("batch")


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Record the log's reduced state as of ``batch_id`` (a retry rewrites the same snapshot)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/snapshot={int(batch_id):012d}")


def latest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(batch id, path) of the newest committed snapshot of a log, if any."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return None
    best = None
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("snapshot=") and name[9:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")) and (best is None or int(name[9:]) > best[0]):
                best = (int(name[9:]), f"{root.rstrip('/')}/{name}")
    return best
