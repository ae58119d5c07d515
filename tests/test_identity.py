import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mpilake.operators import identity as I
from mpilake.operators.blocking import pair_groups
from sequential_model import resolve as model_resolve

SCHEMA = ("source_system string, source_patient_id string, first_name string, last_name string, full_name string, "
          "birth_date date, cin string, birth_city string, address string, gender string, phone string")
D = dt.date(1990, 5, 12)


def rec(sid, name, birth=D, cin="", city="", system="pharmacy", phone=""):
    return (system, sid, "", "", name, birth, cin, city, "", "", phone)


def decide(spark, rows, spec=I.CIN_PROFILE):
    df = spark.createDataFrame(rows, SCHEMA)
    out = I.resolve_identities(df, spec).collect()
    return {r["source_patient_id"]: (r["master_patient_id"], r["method"], r["score"]) for r in out}


def test_same_date_and_card_is_exact_whatever_the_name(spark):
    born = dt.date(1958, 2, 28)
    got = decide(spark, [rec("M1", "Voahangy Solofo", born, "301958022811", "Antsirabe"), rec("M2", "V. Solofoniaina", born, "301958022811"),
                         rec("M3", "Voahangy Solofo", dt.date(1958, 2, 27), "301958022811", "Antsirabe")])
    assert got["M1"] == ("PAT-0001", "new_master", 1.0)
    assert got["M2"] == ("PAT-0001", "exact", 1.0)
    assert got["M3"][:2] == ("PAT-0002", "new_master")


def test_weights_decide_whether_a_missing_card_matters(spark):
    born = dt.date(2003, 11, 9)
    rows = [rec("K1", "Tiana Fanja", born, "", "Mahajanga"), rec("K2", "Tiana Fanja", born, "512003110917", "Mahajanga")]
    assert decide(spark, rows)["K2"][1] == "probabilistic"
    strict = I.MatchSpec(name_weight=0.3, birth_weight=0.2, strong_weight=0.4, city_weight=0.1)
    assert decide(spark, rows, strict)["K2"][1] == "new_master"


def test_records_without_identity_are_people_of_their_own(spark):
    got = decide(spark, [rec("N1", "", None), rec("N2", "", None), rec("N3", "", None, system="imaging")])
    assert sorted(g[0] for g in got.values()) == ["PAT-0001", "PAT-0002", "PAT-0003"]


def test_phone_profile_links_by_phone_and_date(spark):
    born = dt.date(1976, 7, 1)
    rows = [rec("T1", "Lalao Bakoly", born, phone="0331112223"), rec("T2", "Bakoly L.", born, phone="0331112223", system="consultation"),
            rec("T3", "Lalao Bakoly", dt.date(1977, 7, 1), phone="0331112223", system="imaging")]
    got = decide(spark, rows, I.PHONE_PROFILE)
    assert got["T2"][:2] == ("PAT-0001", "exact") and got["T3"][1] == "new_master"


def test_master_ids_past_9999(spark):
    df = spark.range(10001).select(F.lit("pharmacy").alias("source_system"), F.format_string("%06d", "id").alias("source_patient_id"))
    ids = {r["source_patient_id"]: r["master_patient_id"] for r in I.master_ids(df).collect()}
    assert ids["000000"] == "PAT-0001" and ids["009998"] == "PAT-9999" and ids["010000"] == "PAT-10001"
    assert len(set(ids.values())) == 10001


NAMES = ["jean rakoto", "jean rakoot", "rakoto jean", "jeanne rakoto", "hery rabe", "hery rab", "", "j rakoto", "Jean Rakoto"]


def _random_rows(rng, n):
    rows = []
    for i in range(n):
        birth = rng.choice([D, D, dt.date(1985, 1, 1), None])
        rows.append(rec(f"{i:03d}", rng.choice(NAMES), birth=birth, cin=rng.choice(["", "", "111222", "333444"]),
                        city=rng.choice(["", "Tana", "tana", "Fianar", "?"]), system=rng.choice(["pharmacy", "consultation", "imaging"]),
                        phone=rng.choice(["", "0341", "0342"])))
    return rows


@pytest.mark.parametrize("weights", [(0.5, 0.3, 0.1, 0.1), (0.85, 0.05, 0.05, 0.05), (0.4, 0.35, 0.05, 0.2)])
def test_matches_sequential_model(spark, weights):
    rng = random.Random(7)
    spec = I.MatchSpec(name_weight=weights[0], birth_weight=weights[1], strong_weight=weights[2], city_weight=weights[3])
    for trial in range(3):
        rows = _random_rows(rng, 40)
        got = decide(spark, rows, spec)
        dicts = [dict(zip(["source_system", "source_patient_id", "first_name", "last_name", "full_name", "birth_date", "cin",
                           "birth_city", "address", "gender", "phone"], r)) for r in rows]
        want = model_resolve(dicts, weights=tuple(round(w * 1000) for w in weights))
        assert {k[1]: (v[0], v[1], round(v[2], 3)) for k, v in want.items()} == {k: (v[0], v[1], round(v[2], 3)) for k, v in got.items()}


def test_chain_is_order_dependent(spark):
    # A ~ B and B ~ C but not A ~ C: C must not join A through B (masters only).
    rows = [rec("1", "jean rakoto", city="Tana"), rec("2", "jean rakotoo", city="Tana"), rec("3", "jean rakotooo")]
    got = decide(spark, rows)
    dicts = [dict(zip(["source_system", "source_patient_id", "first_name", "last_name", "full_name", "birth_date", "cin",
                       "birth_city", "address", "gender", "phone"], r)) for r in rows]
    want = model_resolve(dicts)
    assert {k[1]: v[:2] for k, v in want.items()} == {k: v[:2] for k, v in got.items()}


def test_repartition_invariance(spark):
    rows = _random_rows(random.Random(3), 60)
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(map(tuple, I.resolve_identities(df).collect()))
    b = sorted(map(tuple, I.resolve_identities(df.repartition(7)).collect()))
    assert a == b


def test_exact_clusters_and_strong_id(spark):
    rows = [rec("B", "Jean Rakoto", cin="111222"), rec("A", "jean rakoto", cin="111222"), rec("C", "Hery", cin="111222"),
            rec("E", "", birth=None), rec("F", "", birth=None)]
    df = spark.createDataFrame(rows, SCHEMA)
    cl = {r["source_patient_id"]: (r["anchor_source_patient_id"], r["cluster_size"]) for r in I.exact_clusters(df).collect()}
    assert cl["B"] == ("A", 2) and cl["A"] == ("A", 2) and cl["C"] == ("C", 1) and cl["E"] == ("E", 1) and cl["F"] == ("F", 1)
    st = {r["source_patient_id"]: (r["anchor_source_patient_id"], r["group_size"]) for r in I.strong_id_match(df).collect()}
    assert st == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3)}


def test_block_candidates_brute_force(spark):
    rows = _random_rows(random.Random(11), 30)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["earlier_id"], r["later_id"]): r["block"] for r in I.block_candidates(df).collect()}
    from sequential_model import fold
    order = sorted(rows, key=lambda r: ({"pharmacy": 0, "consultation": 1, "imaging": 2}[r[0]], r[1]))
    want = {}
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            kinds = []
            if fold(a[4])[:4] and fold(a[4])[:4] == fold(b[4])[:4]:
                kinds.append("prefix")
            if a[5] is not None and a[5] == b[5]:
                kinds.append("birth")
            if a[6] and a[6] == b[6]:
                kinds.append("cin")
            if kinds:
                want[(a[1], b[1])] = kinds[0]
    assert got == want


def test_plan_has_no_cartesian_or_row_udf(spark):
    df = spark.createDataFrame(_random_rows(random.Random(5), 10), SCHEMA)
    keyed = I._keys(I.match_view(df))
    plan = I.class_edges(keyed, I.CIN_PROFILE)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_score_pairs_match_model(spark):
    from sequential_model import fold, name_thousandths

    rows = _random_rows(random.Random(21), 30)
    df = spark.createDataFrame(rows, SCHEMA)
    by_id = {r[1]: r for r in rows}
    for r in I.score_pairs(df).collect():
        a, b = by_id[r["earlier_id"]], by_id[r["later_id"]]
        want = name_thousandths(a[4], b[4], 500)
        want += 300 if (a[5] is not None and a[5] == b[5]) else 0
        want += 100 if (a[6] and a[6] == b[6]) else 0
        want += 100 if (a[7] and b[7] and fold(a[7]) == fold(b[7])) else 0
        assert round(r["score"] * 1000) == want


def test_resolve_by_anchor_matches_model(spark):
    from sequential_model import fold

    rows = _random_rows(random.Random(17), 50)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["source_patient_id"]: (r["master_patient_id"], r["method"], r["score"]) for r in I.resolve_by_anchor(df).collect()}
    rank = {"pharmacy": 0, "consultation": 1, "imaging": 2}
    ordered = sorted(rows, key=lambda r: (rank[r[0]], r[1]))
    anchors, anchor_of = [], {}
    first = {}
    for r in ordered:
        key = (r[5], r[6], fold(r[4]))
        if r[5] is None and r[6] == "" and fold(r[4]) == "":
            anchors.append(r)
            anchor_of[r[1]] = r[1]
        elif key in first:
            anchor_of[r[1]] = first[key]
        else:
            first[key] = r[1]
            anchors.append(r)
            anchor_of[r[1]] = r[1]
    cols = ["source_system", "source_patient_id", "first_name", "last_name", "full_name", "birth_date", "cin", "birth_city", "address", "gender", "phone"]
    model = {k[1]: v for k, v in model_resolve([dict(zip(cols, r)) for r in anchors]).items()}
    for sid, anchor in anchor_of.items():
        if sid == anchor:
            assert got[sid][:2] == model[sid][:2] and round(got[sid][2], 3) == round(model[sid][2], 3)
        else:
            assert got[sid] == (model[anchor][0], "exact", 1.0)


def test_hot_copy_group_stays_linear(spark):
    # A third of the records are copies of one person under different ids (made-up rows).
    rng = random.Random(9)
    rows = [rec(f"H{i:04d}", "Jean Rakoto", cin="101024045", city="Tana", system=rng.choice(["pharmacy", "imaging"])) for i in range(300)]
    rows += [rec(f"X{i:04d}", "Jean Rakoto", cin="", city="Tana") for i in range(100)]
    rows += _random_rows(rng, 200)
    def n_edges(rs):
        return I.class_edges(I._keys(I.match_view(spark.createDataFrame(rs, SCHEMA))), I.CIN_PROFILE).count()

    assert n_edges(rows) == n_edges(rows[299:])  # 300 copies cost what one copy costs
    got = decide(spark, rows)
    cols = ["source_system", "source_patient_id", "first_name", "last_name", "full_name", "birth_date", "cin", "birth_city", "address", "gender", "phone"]
    want = model_resolve([dict(zip(cols, r)) for r in rows])
    assert {k[1]: (v[0], v[1], round(v[2], 3)) for k, v in want.items()} == {k: (v[0], v[1], round(v[2], 3)) for k, v in got.items()}


def test_block_sizes_count_pairs(spark):
    rows = [rec("1", "jean rakoto", cin="77"), rec("2", "jeanne rabe", cin="77"), rec("3", "jean rakoto"), rec("4", "", birth=None)]
    got = {(r["block"], r["value"]): (r["n_records"], r["n_pairs"]) for r in I.block_sizes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("prefix", "jean"): (3, 3), ("birth", str(D)): (3, 3), ("cin", "77"): (2, 1)}


def test_probable_matches_brute_force(spark):
    from collections import defaultdict

    from sequential_model import fold, name_thousandths

    rows = _random_rows(random.Random(33), 60)
    alike = defaultdict(list)
    for r in sorted(rows, key=lambda r: ({"pharmacy": 0, "consultation": 1, "imaging": 2}[r[0]], r[1])):
        alike[(r[5], r[6], r[4].lower(), fold(r[7]) if r[7] else None)].append(r)
    groups = list(alike.items())  # in the order of their first records
    want = {}
    for i, ((birth, cin, name, town), earlier) in enumerate(groups):
        for (birth2, cin2, name2, town2), later in groups[i + 1:]:
            same_birth, same_cin = birth is not None and birth == birth2, cin != "" and cin == cin2
            same_prefix = fold(name)[:4] != "" and fold(name)[:4] == fold(name2)[:4]
            same_key = (birth, cin, fold(name)) == (birth2, cin2, fold(name2)) != (None, "", "")
            score = name_thousandths(name, name2, 500) + 300 * same_birth + 100 * same_cin + 100 * (town is not None and town == town2)
            if (same_birth or same_cin or same_prefix) and not same_key and not (same_birth and same_cin) and score >= 800:
                want[(earlier[0][1], later[0][1])] = (len(earlier), len(later), score)
    got = {(r["earlier_id"], r["later_id"]): (r["earlier_records"], r["later_records"], round(r["score"] * 1000))
           for r in I.probable_matches(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert want and got == want


@pytest.mark.parametrize("percent", [45, 50, 60, 65, 70])
def test_low_thresholds_match_sequential_model(spark, percent):
    rows = _random_rows(random.Random(percent), 60)
    cols = ["source_system", "source_patient_id", "first_name", "last_name", "full_name", "birth_date", "cin", "birth_city", "address", "gender", "phone"]
    want = model_resolve([dict(zip(cols, r)) for r in rows], threshold=10 * percent)
    got = decide(spark, rows, I.MatchSpec(threshold=percent / 100))
    assert {k[1]: (v[0], v[1], round(v[2], 3)) for k, v in want.items()} == {k: (v[0], v[1], round(v[2], 3)) for k, v in got.items()}


def test_a_common_name_beginning_alone_makes_no_pairs_to_score(spark):
    # Made-up people of one town with different names and birth dates: at 0.60 only equal names could match.
    rows = [rec(f"{i:03d}", f"rama {'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}", birth=dt.date(1950, 1, 1) + dt.timedelta(i), city="Tana") for i in range(100)]
    spec = I.MatchSpec(threshold=0.60)
    view = I.match_view(spark.createDataFrame(rows, SCHEMA), spec).withColumn("id", F.col("source_patient_id"))
    assert pair_groups(view, I._block_keys(I._probable_keys(spec), spec)).count() == 0


def test_records_like_no_other_need_no_look_at_groups(spark):
    rows = [rec(f"{i:02d}", f"hery {'abcdefghij'[i % 10] * 4}{i}", birth=dt.date(1950, 1, 1) + dt.timedelta(i), cin=f"9{i:05d}") for i in range(30)]
    keyed = I._keys(I.match_view(spark.createDataFrame([*rows, rec("99", *rows[0][4:5], birth=rows[0][5], cin=rows[0][6])], SCHEMA)))
    assert {keyed.schema[c].dataType.simpleString() for c in ("ord", "tkey", "ekey", "skey")} == {"bigint"}
    looks = I._neighbour_groups(keyed, I.class_edges(keyed, I.CIN_PROFILE)).collect()
    assert sorted(r["kind"] for r in looks) == ["e", "s"] and len({r["ord"] for r in looks}) == 1
