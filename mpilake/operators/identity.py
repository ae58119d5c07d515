"""Identity resolution: link source patient records to master patients, on executors only.

Resolution is an ordered greedy pass: records are visited in a fixed order (source rank, then source id as
text) and each one is compared with the masters created before it. It is exact first (same exact key, or
same birth date and strong id), then probabilistic (best blocked score at or above the threshold), else the
record becomes a new master. Masters never change.

A record therefore becomes a master exactly when none of its earlier *possible matches* became a master: the
masters are the lexicographically first maximal independent set of the "could match" graph, settled here in
synchronous rounds of joins (each round checkpointed); only then is each linked record's master picked.

The graph is never listed pair by pair. Exact matches are equivalence classes (same exact key, or same
birth date and strong id), so they are read from per-group aggregates. Records identical in every compared
field form one twin class, and probable matches are scored between classes, within blocks chosen from the
weights: when name, strong id and town together cannot reach the threshold, a match needs an equal birth
date and, within a date, an equal town or an (almost) identical name. A group of copies holding a large
share of all records therefore costs one class, not a clique of pairs, and no block is handled in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mpilake.functions import text as T
from mpilake.operators.blocking import Weights, pairs_in_blocks
from mpilake.operators.canonical import SOURCE_RANK
from mpilake.operators.numbering import dense_number, master_id
from mpilake.session import checkpoint_root


@dataclass(frozen=True)
class MatchSpec:
    """Matching parameters: the strong identifier column, the score weights and the threshold."""

    strong_id: str = "cin"
    name_weight: float = 0.5
    birth_weight: float = 0.3
    strong_weight: float = 0.1
    city_weight: float = 0.1
    threshold: float = 0.80
    prefix_len: int = 4

    @property
    def w_name(self) -> int:
        return round(self.name_weight * 1000)

    @property
    def w_birth(self) -> int:
        return round(self.birth_weight * 1000)

    @property
    def w_strong(self) -> int:
        return round(self.strong_weight * 1000)

    @property
    def w_city(self) -> int:
        return round(self.city_weight * 1000)

    @property
    def t(self) -> int:
        return round(self.threshold * 1000)

    @property
    def birth_required(self) -> bool:
        """True when no pair without an equal birth date can reach the threshold."""
        return self.w_name + self.w_strong + self.w_city < self.t


CIN_PROFILE = MatchSpec()
PHONE_PROFILE = MatchSpec(strong_id="phone", strong_weight=0.2, city_weight=0.0)

# Fixed explanation of each decision kind.
EXPLANATIONS = {
    "exact": "nom, date de naissance et CIN normalises identiques",
    "probabilistic": "similarite nom/date/CIN/ville au-dessus du seuil",
    "new_master": "aucun match explicable au-dessus du seuil",
}

_KEY = ["source_system", "source_patient_id"]


def source_rank(col: str = "source_system") -> Column:
    expr = None
    for system, rank in SOURCE_RANK.items():
        expr = (F.when(F.col(col) == system, F.lit(rank)) if expr is None else expr.when(F.col(col) == system, F.lit(rank)))
    return expr.otherwise(F.lit(len(SOURCE_RANK)))


def match_view(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """The comparison fields of canonical records: folded name, its prefix, lower-cased name, town key."""
    return records.select(
        "source_system",
        "source_patient_id",
        source_rank().alias("src_rank"),
        "birth_date",
        F.coalesce(F.col(spec.strong_id), F.lit("")).alias("strong"),
        # NULL when the town is missing; a present town may still fold to ''.
        F.when(F.coalesce(F.col("birth_city"), F.lit("")) != "", T.fold_name_key("birth_city")).alias("city_key"),
        T.fold_name_key("full_name").alias("fold"),
        F.lower(F.coalesce(F.col("full_name"), F.lit(""))).alias("lname"),
    ).withColumn("prefix", F.substring("fold", 1, spec.prefix_len))


def _exact_key_empty(prefix: str = "") -> Column:
    return F.col(prefix + "birth_date").isNull() & (F.col(prefix + "strong") == "") & (F.col(prefix + "fold") == "")


# Join keys: name -> (key expressions, condition for a record to take part)
def _join_keys(name: str, spec: MatchSpec):
    birth_known = F.col("birth_date").isNotNull()
    if name == "prefix":
        return [F.col("prefix")], F.col("prefix") != ""
    if name == "birth":
        return [F.col("birth_date")], birth_known
    if name == "cin":
        return [F.col("strong")], F.col("strong") != ""
    if name == "birth_strong":
        return [F.col("birth_date"), F.col("strong")], birth_known & (F.col("strong") != "")
    if name == "exact":
        return [F.coalesce(F.col("birth_date").cast("string"), F.lit("")), F.col("strong"), F.col("fold")], ~_exact_key_empty()
    if name == "birth_lname":
        return [F.col("birth_date"), F.col("lname")], birth_known
    if name == "birth_city":
        return [F.col("birth_date"), F.col("city_key")], birth_known & F.col("city_key").isNotNull()
    if name == "birth_long_name":
        # Names so long that a near-identical pair can still round to the full name weight.
        return [F.col("birth_date")], birth_known & (F.length("lname") >= max(spec.w_name // 2, 1))
    if name == "prefix_city":
        return [F.col("prefix"), F.col("city_key")], (F.col("prefix") != "") & F.col("city_key").isNotNull()
    # Pairs with a different birth date or none: equal names, or names long enough for a near-identical one.
    same_name = {"prefix_lname": ["lname"], "prefix_city_lname": ["lname", "city_key"]}
    if name in same_name:
        return [F.col(c) for c in same_name[name]], (F.col("prefix") != "") & F.col(same_name[name][-1]).isNotNull()
    if name in ("prefix_long_name", "prefix_city_long_name"):
        keys, known = _join_keys(name.removesuffix("_long_name"), spec)
        return keys, known & (F.length("lname") >= max(spec.w_name // 2, 1))
    raise ValueError(name)


def _key_entry(key_name: str, spec: MatchSpec) -> Column:
    """(kind, value) of one join key of a record, NULL when the record does not take part in that key."""
    keys, cond = _join_keys(key_name, spec)
    value = F.concat_ws("\u0001", *[k.cast("string") for k in keys])
    return F.when(cond, F.struct(F.lit(key_name).alias("kind"), value.alias("value")))


def _probable_keys(spec: MatchSpec) -> list[str]:
    """Join keys that can pair two records of *different* exact groups whose score may reach the threshold."""
    names = []
    if not spec.birth_required:
        # Without an equal birth date, a pair shares the strong id, or the prefix and all that the score still needs.
        names.append("cin")
        if spec.t < spec.w_name:
            return ["prefix", "birth", "cin"]
        if spec.t == spec.w_name:
            names += ["prefix_lname", "prefix_long_name"]
        if spec.t - spec.w_city < spec.w_name:
            names.append("prefix_city")
        elif spec.t - spec.w_city == spec.w_name:
            names += ["prefix_city_lname", "prefix_city_long_name"]
    need_name_alone = spec.t - spec.w_birth
    if need_name_alone < spec.w_name:
        names.append("birth")  # a partly similar name alone can reach the threshold
    elif need_name_alone == spec.w_name:
        names += ["birth_lname", "birth_long_name"]
    if spec.w_city > 0 and spec.t - spec.w_birth - spec.w_city <= spec.w_name:
        names.append("birth_city")
    return names


def _block_keys(names: list[str], spec: MatchSpec) -> list[Column]:
    return [_key_entry(name, spec)["value"] for name in names]


def _weights(spec: MatchSpec, least: int | None = None) -> Weights:
    return Weights(spec.w_name, spec.w_birth, spec.w_strong, spec.w_city, least)


# Fields of a twin class: records identical in everything the matcher compares.
_CLASS_FIELDS = ["tkey", "birth_date", "strong", "city_key", "fold", "lname", "prefix"]
_NONE = "\u0002"


def _keys(view: DataFrame) -> DataFrame:
    """Per record: its number in processing order (ord), twin class (tkey), exact-key group (ekey) and
    birth+strong-id group (skey). A group is named by the number of its first record; an ekey or skey that no
    other record has is NULL.

    Two records are exact matches exactly when they share an ekey or an skey, so both are equivalence
    classes and exact matching never needs record pairs. All that follows shuffles these numbers, not names.
    """
    checkpoint_root(view.sparkSession)
    # Stored before the sort, which reads its input twice; stored after it, because the numbers depend on the partitions.
    rows = view.checkpoint(eager=True).orderBy("src_rank", *reversed(_KEY)).withColumn("ord", F.monotonically_increasing_id()).checkpoint(eager=True)
    birth = F.coalesce(F.col("birth_date").cast("string"), F.lit(_NONE))
    texts = {
        "tkey": F.concat_ws("\u0001", birth, "strong", "fold", "lname", F.coalesce("city_key", F.lit(_NONE))),
        "ekey": F.when(~_exact_key_empty(), F.concat_ws("\u0001", birth, "strong", "fold")),
        "skey": F.when(F.col("birth_date").isNotNull() & (F.col("strong") != ""), F.concat_ws("\u0001", birth, "strong")),
    }
    digests = F.array(*(F.unhex(F.md5(F.concat(F.lit(name), text))) for name, text in texts.items()))
    entries = rows.select("ord", F.posexplode(digests).alias("kind", "digest")).where("digest IS NOT NULL")
    shared = entries.groupBy("digest").agg(F.min("ord").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = [F.max(F.when(F.col("kind") == i, F.col("first"))).alias(name) for i, name in enumerate(texts)]
    groups = entries.join(shared, "digest").groupBy("ord").agg(*firsts)
    return rows.join(groups, "ord", "left").withColumn("tkey", F.coalesce("tkey", "ord"))


def class_edges(keyed: DataFrame, spec: MatchSpec) -> DataFrame:
    """Probable matches between twin classes (a, b): not exact, sharing a block, score at or above the
    threshold. Listed in both directions, with the score in thousandths and the first shared block kind.

    Copies of one record form one class, so a heavily copied record costs one row here, not a clique.
    """
    names = _probable_keys(spec)
    schema = "a bigint, b bigint, score int, block_rank int"
    if not names:
        return keyed.sparkSession.createDataFrame([], schema)
    classes = keyed.where("ord = tkey").select(*_CLASS_FIELDS).withColumnRenamed("tkey", "id")
    pairs = pairs_in_blocks(classes, _block_keys(names, spec), _weights(spec, spec.t))
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(ways.alias("way"), "score", F.col("block").alias("block_rank")).select("way.a", "way.b", "score", "block_rank")


def _memberships(state: DataFrame) -> DataFrame:
    """(record, group) rows: each record belongs to its twin class, exact-key group and strong-id group."""
    groups = F.filter(
        F.array(
            F.struct(F.lit("t").alias("kind"), F.col("tkey").alias("key")),
            F.struct(F.lit("e").alias("kind"), F.col("ekey").alias("key")),
            F.struct(F.lit("s").alias("kind"), F.col("skey").alias("key")),
        ),
        lambda g: g["key"].isNotNull(),
    )
    return state.select("ord", "st", F.explode(groups).alias("g")).select("ord", "st", F.col("g.kind").alias("kind"), F.col("g.key").alias("key"))


def _group_marks(state: DataFrame) -> DataFrame:
    """Per group: its earliest master member (mm) and earliest member not yet linked (mo)."""
    st = F.col("st")
    return _memberships(state).groupBy("kind", "key").agg(
        F.min(F.when(st == 1, F.col("ord"))).alias("mm"), F.min(F.when(st != 2, F.col("ord"))).alias("mo")
    )


def _neighbour_groups(keyed: DataFrame, edges: DataFrame) -> DataFrame:
    """Per record, the groups holding its possible earlier matches: its own exact-key and strong-id groups
    (every member is an exact match) and every twin class with a probable edge to its own class. Groups that
    begin with the record or after it hold none."""
    own = keyed.select("ord", F.explode(F.array(
        F.struct(F.lit("e").alias("kind"), F.col("ekey").alias("key")),
        F.struct(F.lit("s").alias("kind"), F.col("skey").alias("key")),
    )).alias("g")).select("ord", "g.kind", "g.key")
    near = keyed.select("ord", "tkey").join(edges.withColumnRenamed("b", "tkey"), "tkey").select("ord", F.lit("t").alias("kind"), F.col("a").alias("key"))
    return own.unionByName(near).where("key < ord")


def _before(a, b) -> Column:
    """``a`` is set and precedes ``b`` (NULL-safe: a missing ``a`` gives false)."""
    return F.coalesce(a < b, F.lit(False))


def _decide_masters(keyed: DataFrame, edges: DataFrame) -> DataFrame:
    """State per record (1 master, 2 linked) by synchronous rounds: a record is linked once an earlier
    neighbour is a master, and becomes a master once all its earlier neighbours are linked.

    A round reads only the records still open, the groups they look at, and the masters of the round before: an
    earlier master would have linked them already. Neighbours are read through group marks (earliest new master and
    earliest open member), so no round lists record pairs, however large a group is.
    """
    active = keyed.select("ord", "tkey", "ekey", "skey", F.lit(0).alias("st"))
    pending = _neighbour_groups(keyed, edges).checkpoint(eager=True)
    settled = []
    ord_ = F.col("ord")
    while True:  # every round settles at least the earliest open record
        votes = pending.join(_group_marks(active), ["kind", "key"]).groupBy("ord").agg(
            F.max(_before(F.col("mm"), ord_)).alias("has_master"), F.max(_before(F.col("mo"), ord_)).alias("open_before")
        )
        new_st = (
            F.when(F.coalesce(F.col("has_master"), F.lit(False)), F.lit(2))
            .when(~F.coalesce(F.col("open_before"), F.lit(False)), F.lit(1))
            .otherwise(F.lit(0))
        )
        active = active.where(F.col("st") == 0).join(votes, "ord", "left").select(
            "ord", "tkey", "ekey", "skey", new_st.alias("st")).checkpoint(eager=True)
        settled.append(active.where(F.col("st") != 0))
        if len(settled) == 16:  # a long chain of records takes many rounds
            settled = [reduce(DataFrame.unionByName, settled).checkpoint(eager=True)]
        left = active.where(F.col("st") == 0)
        if left.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        pending = pending.join(left.select("ord"), "ord", "left_semi").checkpoint(eager=True)
        active = active.where(F.col("st") != 2)


def resolve_view(view: DataFrame, spec: MatchSpec = CIN_PROFILE,
                 existing: DataFrame | None = None, offset: int = 0) -> DataFrame:
    """Decisions (master_patient_id, source_system, source_patient_id, method, score) for a match view.

    ``existing`` lists masters decided earlier (source_system, source_patient_id, master_patient_id): they
    keep their ids and get no new decision; new masters are numbered from ``offset`` + 1.
    """
    keyed = _keys(view).checkpoint(eager=True)
    names = keyed.select("ord", *_KEY)
    if existing is not None:
        existing = names.join(existing.select(*_KEY, "master_patient_id"), _KEY).select("ord", "master_patient_id")
    decided = _decide(keyed, class_edges(keyed, spec).checkpoint(eager=True), existing, offset)
    return decided.join(names, "ord").select("master_patient_id", *_KEY, "method", "score")


def _decide(keyed: DataFrame, edges: DataFrame, existing: DataFrame | None = None, offset: int = 0) -> DataFrame:
    """Settle the masters, then pick each linked record's master: ord, master_patient_id, method, score."""
    state = _decide_masters(keyed, edges)

    new = state.where(F.col("st") == 1).select("ord")
    if existing is not None:
        old = new.join(existing, "ord")
        new = new.join(existing, "ord", "left_anti")
    masters = dense_number(new, ["ord"], "master_no").select("ord", master_id(F.col("master_no") + F.lit(offset)).alias("master_patient_id"))
    new_masters = masters.select("ord", "master_patient_id", F.lit("new_master").alias("method"), F.lit(1.0).alias("score"))
    if existing is not None:
        masters = masters.unionByName(old)

    # Each linked record: its oldest exact master, else the best probable class (score, block kind, age).
    linked = state.where(F.col("st") == 2)
    marks = _group_marks(state).where(F.col("mm").isNotNull())
    marks_t, marks_e, marks_s = (marks.where(F.col("kind") == k).select(F.col("key").alias(f"{k}key"), F.col("mm").alias(f"mm_{k}")) for k in "tes")
    ord_ = F.col("ord")
    exact = linked.join(marks_e, "ekey", "left").join(marks_s, "skey", "left").select(
        "ord", "tkey",
        F.least(F.when(_before(F.col("mm_e"), ord_), F.col("mm_e")), F.when(_before(F.col("mm_s"), ord_), F.col("mm_s"))).alias("exact_master"),
    )
    options = edges.join(marks_t.withColumnRenamed("tkey", "a"), "a").select(F.col("b").alias("tkey"), F.col("mm_t").alias("mm"), "score", "block_rank")
    probable = exact.where(F.col("exact_master").isNull()).join(options, "tkey").where(_before(F.col("mm"), ord_)).groupBy("ord").agg(
        F.min(F.struct((-F.col("score")).alias("k1"), F.col("block_rank").alias("k2"), F.col("mm").alias("k3"))).alias("b")
    )
    chosen = exact.join(probable, "ord", "left").select(
        "ord",
        F.coalesce(F.col("exact_master"), F.col("b.k3")).alias("master_ord"),
        F.when(F.col("exact_master").isNotNull(), F.lit("exact")).otherwise(F.lit("probabilistic")).alias("method"),
        F.when(F.col("exact_master").isNotNull(), F.lit(1.0)).otherwise(-F.col("b.k1") / F.lit(1000.0)).alias("score"),
    )
    ids = masters.select(F.col("ord").alias("master_ord"), "master_patient_id")
    return new_masters.unionByName(chosen.join(ids, "master_ord").select("ord", "master_patient_id", "method", "score"))


def resolve_identities(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """One decision per canonical record: master_patient_id, source_system, source_patient_id, method, score."""
    return resolve_view(match_view(records, spec), spec)


def resolve_at_thresholds(records: DataFrame, percents: list[int], spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """The decisions of ``resolve_identities`` for each threshold, with ``threshold_pct``.

    Pairs are compared once, at the lowest threshold. Then all thresholds are settled side by side, each with records and
    groups of its own. Master ids are numbered over all of them, so they only tell masters apart.
    """
    keyed = _keys(match_view(records, spec)).checkpoint(eager=True)
    edges = class_edges(keyed, replace(spec, threshold=min(percents) / 100)).checkpoint(eager=True)
    percent = F.explode(F.array(*map(F.lit, percents))).alias("pct")

    def apart(df: DataFrame, columns: list[str]) -> DataFrame:
        # Numbers of different thresholds differ, and those of one threshold keep their order.
        return df.withColumns({c: F.col(c) * 128 + F.col("pct") for c in columns}).drop("pct")

    copies = apart(keyed.select("ord", "tkey", "ekey", "skey", percent), ["ord", "tkey", "ekey", "skey"])
    kept = apart(edges.select("*", percent).where(F.col("score") >= F.col("pct") * 10), ["a", "b"])
    decided = _decide(copies, kept).withColumn("threshold_pct", (F.col("ord") % 128).cast("int")).withColumn("ord", F.expr("ord div 128"))
    return decided.join(keyed.select("ord", *_KEY), "ord").select("master_patient_id", *_KEY, "method", "score", "threshold_pct")


def merge_conflicts(decisions: DataFrame, records: DataFrame) -> DataFrame:
    """Masters whose records hold different national ids, genders or birth dates, with all values and records.

    Missing values never conflict. Only the records of masters in conflict are gathered.
    """
    fields = {"cin": "cins", "gender": "genders", "birth_date": "birth_dates"}
    known = {c: F.when(F.col(c).cast("string") != "", F.col(c)) for c in fields}
    rows = decisions.select("master_patient_id", *_KEY).join(records.select(*_KEY, *(known[c].alias(c) for c in fields)), _KEY)
    differ = {c: F.min(c) != F.max(c) for c in fields}
    names = F.filter(F.array(*[F.when(differ[c], F.lit(c)) for c in fields]), lambda x: x.isNotNull())
    found = rows.groupBy("master_patient_id").agg(F.count(F.lit(1)).alias("n_records"), names.alias("in_conflict")).where(F.size("in_conflict") > 0)
    order = F.struct(source_rank().alias("rank"), "source_patient_id", F.concat_ws(":", *_KEY).alias("name"))
    gathered = rows.join(found.select("master_patient_id"), "master_patient_id", "left_semi").groupBy("master_patient_id").agg(
        *[F.sort_array(F.collect_set(c)).alias(many) for c, many in fields.items()], F.sort_array(F.collect_list(order)).alias("r")
    )
    return found.join(gathered, "master_patient_id").select(
        "master_patient_id", "n_records", "in_conflict", *fields.values(), F.col("r.name").alias("records")
    )


def _touching(prior: DataFrame, fresh: DataFrame, spec: MatchSpec) -> DataFrame:
    """Rows of ``prior`` sharing at least one matching key (exact group, strong-id group or a probable-match
    key) with some row of ``fresh``; other prior rows cannot influence any fresh decision."""
    names = ["exact", "birth_strong", *_probable_keys(spec)]

    def keys(view: DataFrame) -> DataFrame:
        entries = F.filter(F.array(*[_key_entry(n, spec) for n in names]), lambda x: x.isNotNull())
        return view.select(*_KEY, F.explode(entries).alias("_k")).select(*_KEY, F.col("_k.kind").alias("kind"), F.col("_k.value").alias("value"))

    wanted = keys(fresh).select("kind", "value").distinct()
    hits = keys(prior).join(wanted, ["kind", "value"], "left_semi").select(*_KEY).distinct()
    return prior.join(hits, _KEY, "left_semi")


def resolve_incremental(arrivals: DataFrame, prior_masters: DataFrame | None, offset: int,
                        spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """Resolve newly arrived canonical records against masters decided before them.

    ``prior_masters`` are canonical records with their ``master_patient_id``; every one of them precedes every
    arrival in the processing order. Only prior masters sharing a matching key with an arrival take part, so a
    micro-batch costs in proportion to itself and its candidate masters, not to the whole index. Decisions are
    returned for the arrivals only; new masters are numbered from ``offset`` + 1.
    """
    late = match_view(arrivals, spec).withColumn("src_rank", F.col("src_rank") + F.lit(len(SOURCE_RANK) + 1))
    if prior_masters is None:
        return resolve_view(late, spec, None, offset)
    early = match_view(prior_masters, spec)
    early = _touching(early.join(prior_masters.select(*_KEY, "master_patient_id"), _KEY), late, spec)
    existing = early.select(*_KEY, "master_patient_id")
    return resolve_view(early.drop("master_patient_id").unionByName(late), spec, existing, offset)


# --- blocking, scoring and clusters as published tables --------------------------------------------------


# Columns of a listed pair, earlier record first.
_PAIR_COLUMNS = {
    "earlier_source_system": "a.source_system", "earlier_id": "a.source_patient_id",
    "later_source_system": "b.source_system", "later_id": "b.source_patient_id",
}


def _block_pairs(records: DataFrame, spec: MatchSpec, measures: dict[str, str]) -> DataFrame:
    """All pairs of records sharing a block, earlier record first, with the given measures."""
    rows = match_view(records, spec).withColumn("id", F.struct("src_rank", "source_patient_id", "source_system"))
    return pairs_in_blocks(rows, _block_keys(["prefix", "birth", "cin"], spec), _weights(spec), _PAIR_COLUMNS | measures)


def block_candidates(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """Every pair sharing a block key (folded-name prefix, birth date, strong id), oriented earlier -> later,
    with the first shared block kind and the unrounded Indel similarity of the lower-cased names."""
    return _block_pairs(records, spec, {"block": "block_name", "name_sim": "similarity"})


def score_pairs(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """The pairs of block_candidates with the weighted score (name, birth, strong id, town) in [0, 1]."""
    pairs = _block_pairs(records, spec, {"name_sim": "similarity", "score": "score"})
    return pairs.withColumn("score", F.col("score") / F.lit(1000.0))


def block_sizes(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """Per block (folded-name prefix, birth date or strong id): its records and the pairs they would make,
    counted without listing them. Shows placeholder dates and shared prefixes before a matching run."""
    entries = F.filter(F.array(*[_key_entry(n, spec) for n in ("prefix", "birth", "cin")]), lambda x: x.isNotNull())
    n = F.count(F.lit(1))
    return match_view(records, spec).select(F.explode(entries).alias("k")).groupBy(
        F.col("k.kind").alias("block"), F.col("k.value").alias("value")
    ).agg(n.alias("n_records"), F.expr("count(1) * (count(1) - 1) div 2").alias("n_pairs"))


def probable_matches(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """Pairs that share a block, are no exact match and score at or above the threshold.

    Records alike in every compared field count as one: a pair names the first record of either side, in
    processing order, and how many records each side has.
    """
    keyed = _keys(match_view(records, spec)).checkpoint(eager=True)
    first = F.min(F.struct("src_rank", "source_patient_id", "source_system"))
    sides = keyed.groupBy("tkey").agg(first.alias("r"), F.count(F.lit(1)).alias("n"))
    a, b = (sides.select(F.col("tkey").alias(s), F.col("r").alias(f"r{s}"), F.col("n").alias(f"n{s}")) for s in "ab")
    pairs = class_edges(keyed, spec).join(a, "a").join(b, "b").where(F.col("ra") < F.col("rb"))
    return pairs.select(
        F.col("ra.source_system").alias("earlier_source_system"), F.col("ra.source_patient_id").alias("earlier_id"),
        F.col("rb.source_system").alias("later_source_system"), F.col("rb.source_patient_id").alias("later_id"),
        F.col("na").alias("earlier_records"), F.col("nb").alias("later_records"), (F.col("score") / 1000.0).alias("score"),
    )


def _group_anchor(view: DataFrame, key_cols: list[Column], member: Column) -> DataFrame:
    """Per record of ``member``: the first record of its key group in the processing order and the group size.

    Groups are reduced by an aggregation (map-side partial) and joined back, so a hot key never has to sit
    in one task as a whole.
    """
    keyed = view.where(member).select(*_KEY, "src_rank", *[k.alias(f"_g{i}") for i, k in enumerate(key_cols)])
    gcols = [f"_g{i}" for i in range(len(key_cols))]
    groups = keyed.groupBy(*gcols).agg(
        F.min(F.struct("src_rank", "source_patient_id", "source_system")).alias("a"), F.count(F.lit(1)).alias("n")
    )
    joined = keyed.join(groups, [keyed[c].eqNullSafe(groups[c]) for c in gcols]).select(
        *[keyed[c] for c in _KEY],
        F.col("a.source_system").alias("anchor_source_system"),
        F.col("a.source_patient_id").alias("anchor_source_patient_id"),
        F.col("n").cast("long").alias("n"),
    )
    return joined


def exact_clusters(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """Cluster of identical exact keys (birth date, strong id, folded name); the earliest record anchors it.
    Records whose key is entirely empty are clusters of their own."""
    view = match_view(records, spec)
    keys = [F.col("birth_date"), F.col("strong"), F.col("fold")]
    grouped = _group_anchor(view, keys, ~_exact_key_empty())
    alone = view.where(_exact_key_empty()).select(
        *_KEY,
        F.col("source_system").alias("anchor_source_system"),
        F.col("source_patient_id").alias("anchor_source_patient_id"),
        F.lit(1).cast("long").alias("n"),
    )
    return grouped.unionByName(alone).withColumnRenamed("n", "cluster_size")


def strong_id_match(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """Records with a birth date and strong id, linked to the first record sharing both."""
    view = match_view(records, spec)
    member = F.col("birth_date").isNotNull() & (F.col("strong") != "")
    return _group_anchor(view, [F.col("birth_date"), F.col("strong")], member).withColumnRenamed("n", "group_size")


def master_ids(records: DataFrame) -> DataFrame:
    """Every record numbered as a new master in processing order: PAT-0001, PAT-0002, ..."""
    keyed = records.select(*_KEY, source_rank().alias("src_rank"))
    numbered = dense_number(keyed, ["src_rank", "source_patient_id"], "n")
    return numbered.select(*_KEY, master_id("n").alias("master_patient_id"))


def resolve_by_anchor(records: DataFrame, spec: MatchSpec = CIN_PROFILE) -> DataFrame:
    """Resolve only the exact-cluster anchors; other members inherit their anchor's master as exact, 1.0."""
    clusters = exact_clusters(records, spec)
    is_anchor = (F.col("source_system") == F.col("anchor_source_system")) & (
        F.col("source_patient_id") == F.col("anchor_source_patient_id")
    )
    anchors = records.join(clusters.where(is_anchor).select(*_KEY), _KEY, "left_semi")
    anchor_decisions = resolve_identities(anchors, spec)
    members = clusters.where(~is_anchor).join(
        anchor_decisions.select(
            F.col("source_system").alias("anchor_source_system"),
            F.col("source_patient_id").alias("anchor_source_patient_id"),
            "master_patient_id",
        ),
        ["anchor_source_system", "anchor_source_patient_id"],
    )
    inherited = members.select("master_patient_id", *_KEY, F.lit("exact").alias("method"), F.lit(1.0).alias("score"))
    return anchor_decisions.unionByName(inherited)


def golden_records(decisions: DataFrame, records: DataFrame) -> DataFrame:
    """One master row per master: the attributes of the record that created it, unchanged."""
    creators = decisions.where(F.col("method") == "new_master").select("master_patient_id", *_KEY)
    return creators.join(records, _KEY).select(
        "master_patient_id", "first_name", "last_name", "full_name", "birth_date", "cin", "birth_city", "address", "gender"
    )


def identity_map(decisions: DataFrame) -> DataFrame:
    """Decisions with their method, score (3 decimals) and the fixed explanation of the method."""
    expl = F.when(F.col("method") == "exact", F.lit(EXPLANATIONS["exact"])).when(
        F.col("method") == "probabilistic", F.lit(EXPLANATIONS["probabilistic"])
    ).otherwise(F.lit(EXPLANATIONS["new_master"]))
    return decisions.select(
        "master_patient_id",
        "source_system",
        "source_patient_id",
        F.col("method").alias("match_method"),
        F.round(F.col("score"), 3).alias("match_score"),
        expl.alias("explanation"),
    )
