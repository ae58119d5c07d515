import datetime as dt
import re
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from mpilake.functions import text as T


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text_unicode_space_and_null(spark):
    values = ["  Jean \t Rakoto ", None, "a  b", "　x y ", "", "   "]
    assert _one(spark, values, T.clean_text) == ["Jean Rakoto", "", "a b", "x y", "", ""]


def test_clean_text_idempotent(spark):
    values = [" a  b ", "é\tÉ", "x  y"]
    once = _one(spark, values, T.clean_text)
    assert _one(spark, once, T.clean_text) == once


def _fold_model(s):
    a = "".join(x for x in unicodedata.normalize("NFKD", s or "") if ord(x) < 128)
    return re.sub("[^a-z0-9]", "", a.lower())


def test_fold_name_key_matches_nfkd(spark):
    values = ["Jean DUPONT", "Hélène", "J. Ravo", None, "Œuvre ß", "ﬁdèle", "Ｒａｋｏｔｏ", "Ǆemal", "Anès\t", "RASOA-VONY 2"]
    got = _one(spark, values, T.fold_name_key)
    assert got == [_fold_model(v) for v in values]
    assert got[:3] == ["jeandupont", "helene", "jravo"]


def test_names_without_accents_fold_about_as_fast_as_they_are_lower_cased(spark):
    import time

    names = spark.range(0, 400_000, 1, 4).select(F.concat(F.lit("Rakoto Jean-"), F.col("id").cast("string")).alias("v"))

    def seconds(column):
        taken = []
        for _ in range(4):  # the first runs also compile
            start = time.perf_counter()
            names.agg(F.sum(F.hash(column))).collect()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(T.fold_name_key("v")) < 4 * seconds(F.regexp_replace(F.lower("v"), "[^a-z0-9]", ""))


def test_national_id(spark):
    values = ["101 02404 5", "abc123", "N/A", None, "1234567890123", "00012345", "115-057-297-677"]
    assert _one(spark, values, T.clean_national_id) == ["101024045", "", "", "", "", "00012345", "115057297677"]


def test_phone(spark):
    values = ["+261 34 12 34 567", "0341234567", "261341234567", None, "2613412", "34-12"]
    assert _one(spark, values, T.clean_phone) == ["0341234567", "0341234567", "0341234567", "", "2613412", "3412"]


def test_gender_codes(spark):
    values = ["H", " homme ", "Male", "FEMININ", "x", None, "féminin", "Femme"]
    assert _one(spark, values, T.gender_code) == ["M", "M", "M", "F", "", "", "", "F"]
    assert _one(spark, values, T.gender_fhir) == ["male", "male", "male", "feminin", "x", None, "féminin", "female"]


def test_mixed_dates(spark):
    values = ["1990-05-12", "1990/05/12", "10/01/1990", "1/2/1990", "10-01-1990", "12/31/1990", "31/02/2022",
              "00/00/0000", "pas-une-date", "", None, " 2022-11-09 00:00:00 "]
    d = dt.date
    assert _one(spark, values, T.parse_mixed_dates) == [
        d(1990, 5, 12), d(1990, 5, 12), d(1990, 1, 10), d(1990, 2, 1), d(1990, 1, 10), d(1990, 12, 31),
        None, None, None, None, None, d(2022, 11, 9)]


def test_split_name(spark):
    df = spark.createDataFrame([("J. Ravo",), ("Ravo",), (None,), ("  a  b c ",)], "v string")
    first, last = T.split_name("v")
    assert [tuple(r) for r in df.select(first, last).collect()] == [("J.", "Ravo"), ("Ravo", ""), ("", ""), ("a", "b c")]
    first, last = T.split_name("v", strip_dots=True)
    assert df.select(first, last).first() == ("J", "Ravo")


def test_letters_of_all_blocks_and_only_whole_dates(spark):
    rows = [("㎏", "12/05/1990 abc"), ("Jean㍱", "010/01/1990"), ("ﬁ Ⅷ 🅰", "+12345-01-01"), ("é", "12/05/1990 08:30")]
    out = spark.createDataFrame(rows, "n string, d string").select(T.fold_name_key("n"), T.parse_mixed_dates("d").cast("string")).collect()
    assert [r[0] for r in out][:2] == ["kg", "jeanhpa"] and out[2][0].startswith("fiviii") and out[3][0] == "e"
    assert [r[1] for r in out] == [None, None, None, "1990-05-12"]


def test_common_subsequence_of_long_names():
    import random

    from mpilake.functions.similarity import lcs_lengths

    def plain(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *row[1:]]
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
            row = new
        return row[-1]

    draw = random.Random(8)
    names = ["".join(draw.choices("abcd é", k=n)) for n in (0, 1, 63, 64, 65, 66, 128, 129, 200, 200)]
    pairs = [(a, b) for a in names for b in names]
    assert lcs_lengths(*zip(*pairs)).tolist() == [plain(a, b) for a, b in pairs]


def test_pairs_of_numbered_names_compare_short_and_long_names():
    from mpilake.functions.similarity import lcs_lengths, lcs_of_pairs

    names = ["", "rakoto jean", "ràkoto jéan", "x" * 64, "x" * 65 + "rakoto", "a\0b", "a\0c", "漢字 rakoto"]
    a, b = (x.ravel() for x in np.indices((len(names), len(names))))
    found = lcs_of_pairs(names, a, b)
    assert found.tolist() == lcs_lengths([names[i] for i in a], [names[i] for i in b]).tolist()
    assert found.reshape(len(names), -1).diagonal().tolist() == [len(name) for name in names]
    assert found.reshape(len(names), -1)[1].tolist() == [0, 11, 9, 0, 6, 1, 1, 6]
