"""Exact deduplication: one document stays of those whose texts are equal byte for byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mpilake.llm.rows import with_row_key, without_rows
from mpilake.session import stored


def content_hash(text: Column) -> Column:
    """The 128-bit content hash, as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return one row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are grouped by content hash, and the aggregation compares the texts themselves inside each hash,
    so different texts never share a group, whatever the hash. Of a group the row with the smallest id stays
    (``keep="largest"``: the largest). Null texts count as empty, and all empty texts form one group. Where an
    id repeats with the same text, ``kept`` holds for each of its rows; ``drop_exact_copies`` keeps one of them.
    An empty table gives no rows; other columns are ignored.

    Copies are combined before the shuffle, so a text that a third of all rows share arrives as one row a task.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    groups = texts.groupBy("digest", "text").agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.select("digest", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")), "texts")
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    rows = texts.select("id", "digest")
    if shared.isEmpty():
        found = rows.join(groups, "digest")
    else:  # different texts with one hash: their rows find their group by the text's second hash as well
        second = texts.select("id", "digest", F.sha2("text", 256).alias("text_sha256"))
        found = second.join(groups, ["digest", "text_sha256"])
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Return one row of each group of equal texts, with all its columns. Ids may repeat or be missing."""
    rows, key = with_row_key(docs, id_col)
    return without_rows(rows, key, exact_groups(rows, key, text_col, keep).where("NOT kept").select(key))
