import datetime as dt
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mpilake.operators import blocking as B
from mpilake.operators import identity as I
from sequential_model import lcs
from test_identity import SCHEMA, _random_rows, rec

SYLLABLES = ["ra", "ko", "to", "vo", "na", "ha", "ja", "so", "fe", "ly", "ri", "ma", "ni", "an", "dri", "be", "tsi", "za"]


def invented_name(rng):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(2, 5))) for _ in range(2))


@pytest.mark.parametrize("tile", [3, 10])
def test_tiles_of_a_block_meet_once_each(spark, monkeypatch, tile):
    rows = spark.createDataFrame(_random_rows(random.Random(2), 70), SCHEMA)
    whole = sorted(tuple(r) for r in I.score_pairs(rows).collect())
    monkeypatch.setattr(B, "TILE", tile)
    assert sorted(tuple(r) for r in I.score_pairs(rows).collect()) == whole
    assert max(Counter(r[:4] for r in whole).values()) == 1


def test_no_tile_pair_holds_a_large_part_of_a_hot_block(spark, monkeypatch):
    monkeypatch.setattr(B, "TILE", 20)
    rng = random.Random(4)
    rows = [rec(f"{i:04d}", invented_name(rng), birth=dt.date(1900, 1, 1) if i % 2 else dt.date(1950, 1, 1) + dt.timedelta(i)) for i in range(600)]
    view = I.match_view(spark.createDataFrame(rows, SCHEMA)).withColumn("id", F.col("source_patient_id"))
    sizes = [r["count"] for r in B.pair_groups(view, [F.col("birth_date").cast("string")]).groupBy("group").count().collect()]
    assert len(sizes) == 15 * 16 / 2 and max(sizes) < 90


def test_names_are_moved_once_to_be_compared(spark):
    rows = spark.createDataFrame(_random_rows(random.Random(3), 50), SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be broadcast
    try:
        view = I.match_view(rows).withColumn("id", F.col("source_patient_id"))
        plan = B.pair_groups(view, [F.col("birth_date").cast("string")])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The other one counts the rows of each block.
    assert plan.count("Exchange hashpartitioning(group") == 1 and plan.count("Exchange hashpartitioning") == 2


def test_pairs_of_few_rows_are_spread_over_many_tasks(spark):
    rng = random.Random(5)
    rows = [rec(f"{i:03d}", "rama" + invented_name(rng), birth=dt.date(1950, 1, 1) + dt.timedelta(i % 90)) for i in range(180)]
    pairs = I.block_candidates(spark.createDataFrame(rows, SCHEMA))
    assert pairs.count() == 180 * 179 // 2
    assert pairs.rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism


def test_listed_pairs_need_no_further_step(spark):
    rng = random.Random(7)
    rows = [rec(f"{i:03d}", "rama" + invented_name(rng)) for i in range(40)]
    pairs = I.block_candidates(spark.createDataFrame(rows, SCHEMA))
    assert pairs._jdf.queryExecution().optimizedPlan().nodeName() == "MapInArrow"
    names = {r[1]: r[4].lower() for r in rows}
    for r in pairs.collect():
        a, b = names[r["earlier_id"]], names[r["later_id"]]
        assert r["earlier_id"] < r["later_id"] and r["block"] == "prefix" and r["name_sim"] == 2.0 * lcs(a, b) / len(a + b)


def test_few_names_of_a_hot_block_are_compared(monkeypatch):
    # 1,500 made-up people share a placeholder date and a town; some names are altered copies of others.
    rng = random.Random(6)
    names = [invented_name(rng) for _ in range(1400)]
    for name in names[:100]:
        at = rng.randrange(len(name))
        names.append(name[:at] + name[at + 1 :])
    count = len(names)
    same = {"birth_date": "1900-01-01", "city_key": "tana", "key0": "x"}
    table = {"group": ["g"] * count, "side": [0] * count, "kind": [0] * count, "id": list(range(count)), "lname": names, "fold": names,
             "prefix": [n[:4] for n in names], **{k: [v] * count for k, v in same.items()}}
    rows = pa.table({**table, "strong": pa.nulls(count, pa.string())})
    compared = []
    plain = B.lcs_lengths
    monkeypatch.setattr(B, "lcs_lengths", lambda a, b: compared.extend(zip(a, b)) or plain(a, b))
    found = {(a, b) for batch in B.compare(rows, B.Weights(500, 300, 100, 100, 800), 1) for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist())}
    pairs = count * (count - 1) // 2
    assert len(compared) < pairs / 10
    assert {(i, 1400 + i) for i in range(100) if names[i] != names[1400 + i]} <= found
    for _ in range(20_000):
        a, b = sorted(rng.sample(range(count), 2))
        score = 400 + (2000 * lcs(names[a], names[b]) + len(names[a] + names[b])) // (2 * len(names[a] + names[b]))
        assert ((a, b) in found) == (score >= 800 and names[a] != names[b])


def test_shared_letters_bound_the_common_subsequence():
    rng = random.Random(1)
    names = [invented_name(rng) for _ in range(60)] + ["", "aaaa", "é" * 9, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]
    marks, lengths = B.letter_marks(names), B.np.array([len(n) for n in names])
    a, b = (x.ravel() for x in B.np.indices((len(names), len(names))))
    assert all(bound >= lcs(names[i], names[j]) for bound, i, j in zip(B.most_shared(marks, lengths, a, b), a, b))


def test_later_rounds_read_only_what_is_open(spark, monkeypatch):
    read = []
    plain = I._group_marks
    monkeypatch.setattr(I, "_group_marks", lambda state: read.append(state.count()) or plain(state))
    # Made-up names, each one letter longer than the last: every second record waits for the one before it.
    chain = [rec(f"{i:02d}", "jean rakoto" + "xyzuvw"[:i] * 2, city="Tana") for i in range(6)]
    alone = [rec(f"Z{i:03d}", invented_name(random.Random(i)), birth=dt.date(1950, 1, 1) + dt.timedelta(i)) for i in range(200)]
    I.resolve_identities(spark.createDataFrame(chain + alone, SCHEMA)).count()
    rounds = read[:-1]  # the last reading is for the masters of linked records
    assert rounds[0] == 206 and len(rounds) > 2
    assert rounds[1] <= 206 and max(rounds[2:]) < 10  # a new master is read once more, then only open records are
