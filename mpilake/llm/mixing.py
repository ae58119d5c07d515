"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are permuted and dealt to blocks. Quotas of whole blocks meet the source's target, and
a tree of even splits hands the drawn blocks to output shards: each half of a node is drawn without replacement
from all of its blocks, so the number of blocks that a source gives to a shard is hypergeometric. Shards hold
disjoint draws and are shuffled one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mpilake.llm.rows import free_name, with_row_key
from mpilake.session import stored

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, ceiling: float) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size).

    Sources in order of their names (code points; null last) take the weights in turn. Their targets sum to
    ``share`` of all sizes, none above ``ceiling`` times its source: what would exceed that is shared again by
    weight among the others. With fewer than 1 / ceiling of the sources' sizes asked for, all limits hold.
    """
    every = Window.partitionBy(F.lit(0))
    named = every.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(named) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    rows = sources.select("*", weight.alias("weight"), (F.col("source_size") * float(ceiling)).alias("limit"))
    # The sources that reach their limit are those with the least limit for their weight. For each source:
    # the size for one unit of weight, if those before it were at their limits and it and the rest were not.
    order = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    rows = rows.withColumn("level", F.min(free).over(every)["level"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", "documents", target.alias("target"))


def split_among_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add the ``shard`` (0 to shards - 1, a power of two) of each drawn block by recursive even splits."""
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(seed + level), "source", "block", "draw"), F.col("source"), "block", "draw")
        right = F.row_number().over(order) * 2 > F.count(F.lit(1)).over(node)
        draws = draws.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    return draws


def mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    ceiling: float = 2.0,
    shards: int = 16,
    seed: int = 17,
) -> DataFrame:
    """Plan a mixture of all documents; return one row per document.

    Columns: the id, ``source``, ``size`` (words; null text: 0), ``source_size``, ``target`` (words wanted from
    its source), ``copies`` (how often the mixture holds the document, at most ``ceiling`` rounded up), ``taken``
    (copies times size) and ``shards`` (the output shard of each copy). A source's taken words differ from its
    target by at most half of one document. Documents without words are taken as often as their block is.
    The result depends on ids, sources, sizes and the seed only, so reruns agree. Null sources form a source of
    their own. Ids are taken to be unique; an empty table gives no rows.

    A source of n documents has about sqrt(n) blocks of sqrt(n) documents: one source's blocks, or one block's
    documents, are ordered together, never a source's documents.
    """
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
    )
    sized = stored(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(sources, weights, share, ceiling)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    targets = targets.withColumnRenamed("source", "of_source")
    rows = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("block", F.pmod("key", F.ceil(F.sqrt("documents"))))
        .drop("of_source")
    )
    # The last pass over a source takes blocks in their order up to the rest; the block where it ends is cut.
    blocks = rows.groupBy("source", "block").agg(
        F.sum("size").alias("block_size"), F.first("rest").alias("rest"), F.first("whole").alias("whole")
    )
    inner = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("room", F.col("rest") - F.coalesce(F.sum("block_size").over(inner), F.lit(0)))
    draws = F.col("whole") + (F.col("room") > 0).cast("int")
    drawn = blocks.where(draws > 0).select("source", "block", F.explode(F.sequence(F.lit(1), draws)).alias("draw"))
    homes = (
        split_among_shards(drawn, shards, seed)
        .groupBy("source", "block")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("draw", "shard"))), lambda d: d["shard"]).alias("homes"))
    )
    plan = blocks.select(F.col("source").alias("of_source"), F.col("block").alias("of_block"), "room", "block_size").join(
        homes.select(F.col("source").alias("home_source"), F.col("block").alias("home_block"), "homes"),
        F.col("of_source").eqNullSafe(F.col("home_source")) & (F.col("of_block") == F.col("home_block")),
        "left",
    )
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
    is_cut = (F.col("room") > 0) & (F.col("room") < F.col("block_size"))
    within = Window.partitionBy("source", "block").orderBy(F.desc("size"), "key", "id").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where(is_cut).withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    cut = cut.withColumn("last", (F.col("ahead") + F.col("size") / 2 <= F.col("room")).cast("int")).drop("ahead")
    rest = rows.where(~is_cut).withColumn("last", (F.col("room") > 0).cast("int"))
    copies = F.col("whole") + F.col("last")
    return cut.unionByName(rest).select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        F.slice(F.coalesce("homes", F.array().cast("array<int>")), F.lit(1), copies).alias("shards"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", seed: int = 17, **options) -> DataFrame:
    """Return the mixture itself: each document's row as often as it is taken, shard by shard, shuffled inside each.

    The columns are those of ``docs``. Options are those of ``mixture``. Rows that share an id, or have none, are
    taken each on its own.
    """
    rows, key = with_row_key(docs, id_col)
    plan = mixture(rows, id_col=key, seed=seed, **options).where("copies > 0")
    plan = plan.select(F.col(key).alias("id"), F.posexplode("shards").alias("copy", "shard"))
    place = free_name(rows, "__place")
    plan = plan.select("id", F.struct("shard", F.xxhash64(F.lit(seed), "id", "copy")).alias(place)).withColumnRenamed("id", f"{place}_id")
    return (
        rows.join(plan, rows[key] == plan[f"{place}_id"])
        .repartitionByRange(place)
        .sortWithinPartitions(place)
        .select(*[rows[c] for c in docs.columns])
    )
