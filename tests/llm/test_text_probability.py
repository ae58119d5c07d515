import math
import re
from collections import Counter

import numpy as np
import pytest

from mpilake.llm import text_probability as tp

TEXTS = ["The cat sat. the CAT", None, "", "é É the", "word " * 3000] + [f"the cat number{i % 7} sat on mat{i}" for i in range(300)]


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("common", [1 << 18, 50])
def test_base_scores_equal_a_plain_count(documents, monkeypatch, common):
    monkeypatch.setattr(tp, "COMMON", common)
    train = TEXTS[::2]
    model = tp.train(documents(train))
    counts = Counter(t for text in train for t in tokens(text))
    total = counts.total()
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (total, len(counts))
    rows = tp.score_texts(documents(TEXTS), model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = tokens(TEXTS[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert r.base_score == pytest.approx(base)
        assert r.score < 0 and (r.bits_per_byte is None) == (not TEXTS[r.doc_id])
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("common", [1 << 18, 150])
def test_phrases_of_rare_words_are_learned(documents, monkeypatch, common):
    monkeypatch.setattr(tp, "COMMON", common)
    usual = " ".join(f"usual{i}" for i in range(130))
    model = tp.train(documents([usual] * 5 + [f"one{i}aa two{i}bb" for i in range(200)]))
    learned, mixed = (r.score for r in tp.score_texts(documents(["one150aa two150bb", "one150aa two160bb"]), model).orderBy("doc_id").collect())
    assert learned > mixed + 0.3


def test_chances_of_different_texts_stay_below_one(documents):
    texts = ["a b", "a c", "a a b", "b"]
    model = tp.train(documents(texts))
    ends = {r.doc_id: r.score for r in tp.score_texts(documents(["", "a", "b", "c"]), model).collect()}
    assert all(score < 0 for score in ends.values()) and sum(10**score for score in ends.values()) < 1


def test_probabilities_of_all_codes_sum_to_one():
    odds = np.random.default_rng(2).normal(0, 1, tp.CONTEXTS * tp.ROWS * 256).astype(np.float32)
    weights = np.full((8, tp.CONTEXTS), 0.3, np.float32)
    codes = np.stack([np.full(256, 7), np.full(256, 200), np.arange(256)], 1).ravel()
    scores = tp.mix_bits(codes, np.arange(0, 769, 3), odds, weights, 0.02)
    assert (10.0 ** scores[2::3]).sum() == pytest.approx(1, abs=1e-3)


def test_empty_tables(documents):
    model = tp.train(documents([]))
    assert tp.score_texts(documents([]), model).count() == 0
    assert tp.score_texts(documents(["a b"]), model).first().n_known == 0


@pytest.mark.parametrize("common, range_bytes", [(1 << 18, 1 << 24), (60, 500)])
def test_scores_equal_a_plain_sum_over_words(documents, monkeypatch, common, range_bytes):
    monkeypatch.setattr(tp, "COMMON", common)
    monkeypatch.setattr(tp, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(tp, "FREQUENT", 20)
    train = documents([t for t in TEXTS if t != TEXTS[4]])
    model = tp.train(train)
    pairs, counts = Counter(), Counter()
    for text in (t for t in TEXTS if t != TEXTS[4]):
        own = tokens(text)
        counts.update(own)
        pairs.update(zip([None, *own], own))
    new = ["the cat sat on mat7 number3", "mat9 mat9 unseen the", "É the"]
    texts = tp.Texts(0, np.frombuffer("".join(new).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in new)]))
    words, shared, offset = tp.read_words(texts)
    codes = model.vocabulary.code(words, shared)
    mixed = tp.mix_bits(codes, offset, model.odds, model.weights, tp.RATE)
    got = {r.doc_id: r.score for r in tp.score_texts(documents(new), model).collect()}
    for i, text in enumerate(new):
        want, before = 0.0, None
        for at, word in enumerate(tokens(text), int(offset[i])):
            chance = 10.0 ** mixed[at] * (counts[word] + 0.5) / model.vocabulary.mass[codes[at]]
            # The end before a text is no word of it; each word counts once as the one before.
            want += math.log10((pairs[before, word] + tp.PRIOR * chance) / (counts[word] + tp.PRIOR))
            before = word
        assert got[i] == pytest.approx(want, rel=2e-3)


def test_rows_with_one_id_or_none_are_scored_one_by_one(spark):
    rows = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (None, "one"), (None, None)], "doc_id long, text string")
    model = tp.train(rows)
    apart = sorted(tuple(r) for r in tp.score_texts(rows, model).select(tp.F.coalesce("doc_id", tp.F.lit(0)), "n_tokens", tp.F.round("score", 6)).collect())
    assert [r[:2] for r in apart] == [(0, 1), (0, 2), (1, 4), (1, 4)]
    together = tp.score_texts(rows, model, learned=tp.F.lit(True))
    assert sorted(tuple(r) for r in together.select(tp.F.coalesce("doc_id", tp.F.lit(0)), "n_tokens", tp.F.round("score", 6)).collect()) == apart


def test_weights_are_refined_through_a_whole_text():
    draw = np.random.default_rng(4)
    odds = draw.normal(0, 1, tp.CONTEXTS * tp.ROWS * 256).astype(np.float32)
    offset = np.array([0, 3, 3, 903, 1000])
    codes = draw.integers(0, 256, 1000)
    start = draw.normal(0.3, 0.1, (8, tp.CONTEXTS))
    rows, got = tp.context_rows(codes, offset), tp.mix_bits(codes, offset, odds, start, 0.02)
    for first, after in zip(offset, offset[1:]):
        weights = start.copy()
        for at in range(first, after):
            node, want = 1, 0.0
            for depth in range(8):
                bit = codes[at] >> (7 - depth) & 1
                inputs = odds[rows[:, at] + node].astype(float)
                chance = 1 / (1 + math.exp(-weights[depth] @ inputs))
                want += math.log10(chance if bit else 1 - chance)
                weights[depth] += 0.02 * (bit - chance) * inputs
                node = node * 2 + bit
            assert got[at] == pytest.approx(want, abs=1e-3)


def test_first_weights_are_the_likeliest():
    draw = np.random.default_rng(5)
    odds = draw.normal(0, 1, tp.CONTEXTS * tp.ROWS * 256).astype(np.float32)
    codes = draw.integers(0, 256, 3000)
    rows = tp.context_rows(codes, np.array([0, 3000]))

    def likelihood(weights):
        return tp.mix_bits(codes, np.array([0, 3000]), odds, weights, 0.0).sum() / math.log10(math.e) - ((weights - 0.25) ** 2).sum() / 2

    best = tp.fit_weights(codes, rows, odds)
    for _ in range(20):
        assert likelihood(best) > likelihood(best + draw.normal(0, 0.05, best.shape))
    assert tp.fit_weights(codes[:0], rows[:, :0], odds) == pytest.approx(0.25)
