"""Name similarity: longest common subsequence (LCS) and the Indel ratio built on it.

The LCS length is computed with the bit-parallel recurrence of Crochemore et al. / Hyyrö (machine words
carry a whole dynamic-programming row), vectorised with numpy across every pair of an Arrow batch. A batch
of N pairs costs O(len a + len b) array operations instead of N * len a * len b Python steps.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType
from pyspark import cloudpickle

_WORD = 64
_CHUNK = 8192
_CELLS = 1 << 21  # machine words that the matches of one batch take at most, unless one pair needs more


def _codes(strings: list[str], width: int, fill: int) -> np.ndarray:
    out = np.full((len(strings), max(width, 1)), fill, dtype=np.int64)
    for i, s in enumerate(strings):
        if s:
            out[i, : len(s)] = np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)
    return out


def _lcs_words(short: list[str], long: list[str]) -> np.ndarray:
    """LCS lengths of pairs; each row of the recurrence takes as many machine words as the shorter string needs."""
    n = len(short)
    la = np.fromiter((len(s) for s in short), dtype=np.int64, count=n)
    width_a, width_b = int(la.max(initial=0)), max(map(len, long), default=0)
    if width_a == 0 or width_b == 0:
        return np.zeros(n, dtype=np.int64)
    a = _codes(short, width_a, -1)
    b = _codes(long, width_b, -2)
    words = -(-width_a // _WORD)
    # match[w, p, j] has bit i set when short[p][64 * w + i] == long[p][j]
    match = np.zeros((words, n, width_b), dtype=np.uint64)
    for i in range(width_a):
        match[i // _WORD] |= (a[:, i : i + 1] == b).astype(np.uint64) << np.uint64(i % _WORD)
    v = np.full((words, n), np.iinfo(np.uint64).max, dtype=np.uint64)
    for j in range(width_b):
        carry = np.zeros(n, dtype=np.uint64)
        for w in range(words):
            u = v[w] & match[w, :, j]
            total = v[w] + u
            summed = total + carry
            carry = ((total < u) | (summed < total)).astype(np.uint64)
            v[w] = summed | (v[w] - u)
    ones = np.zeros(n, dtype=np.int64)
    for w in range(words):
        bits = np.clip(la - w * _WORD, 0, _WORD)
        mask = np.where(bits == _WORD, np.iinfo(np.uint64).max, (np.uint64(1) << (bits % _WORD).astype(np.uint64)) - np.uint64(1))
        ones += np.bitwise_count(v[w] & mask)
    return la - ones


def _lcs_of_known(names: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """LCS lengths of pairs of names, given by their numbers. No name is longer than a machine word has bits.

    One table tells where each name has each letter, so a pair only looks up the letters of its first name.
    """
    lengths = np.fromiter(map(len, names), np.int64, len(names))
    row = np.repeat(np.arange(len(names)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters, letter = np.unique(np.frombuffer("".join(names).encode("utf-32-le"), np.uint32), return_inverse=True)
    width = len(letters) + 1  # the last column is for places behind the end of a name
    text = np.full((int(lengths.max(initial=0)), len(names)), width - 1)
    text[place, row] = letter
    places = np.zeros(len(names) * width, np.uint64)
    np.add.at(places, row * width + letter, np.uint64(1) << place.astype(np.uint64))
    out = np.zeros(len(a), np.int64)
    for start in range(0, len(a), _CHUNK):
        first, second = a[start : start + _CHUNK], b[start : start + _CHUNK] * width
        v = np.full(len(first), np.iinfo(np.uint64).max, np.uint64)
        for column in text[: lengths[first].max()]:
            u = v & places[column[first] + second]
            v = (v + u) | (v - u)
        out[start : start + _CHUNK] = _WORD - np.bitwise_count(v).astype(np.int64)
    return out


def lcs_lengths(a_values, b_values) -> np.ndarray:
    """LCS length of each pair of strings (None counts as empty)."""
    a_values, b_values = list(a_values), list(b_values)
    number = {name: i for i, name in enumerate(dict.fromkeys([*a_values, *b_values]))}
    a, b = (np.fromiter(map(number.__getitem__, values), np.int64, len(values)) for values in (a_values, b_values))
    return lcs_of_pairs(["" if name is None else str(name) for name in number], a, b)


def lcs_of_pairs(names: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """LCS length of each pair of names, given by their numbers: for many pairs of few names."""
    long = np.fromiter((len(name) > _WORD for name in names), bool, len(names))
    short = ["" if much else name for name, much in zip(names, long)]
    if len(names) * len(set().union(*short)) > _CELLS:
        long[:], out = True, np.zeros(len(a), np.int64)
    else:
        out = _lcs_of_known(short, a, b)
    rest = np.flatnonzero(long[a] | long[b])
    pairs = [sorted((names[i], names[j]), key=len) for i, j in zip(a[rest], b[rest])]
    out[rest] = [len(x) if x == y else 0 for x, y in pairs]
    order = sorted((i for i, (x, y) in enumerate(pairs) if x and x != y), key=lambda i: len(pairs[i][1]), reverse=True)
    start = 0
    while start < len(order):
        longest = len(pairs[order[start]][1])
        part = order[start : start + max(1, min(_CHUNK, _CELLS // (longest * -(-longest // _WORD))))]
        out[rest[part]] = _lcs_words([pairs[i][0] for i in part], [pairs[i][1] for i in part])
        start += len(part)
    return out


@pandas_udf(IntegerType())
def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched LCS length of two string columns."""
    return pd.Series(lcs_lengths(a.tolist(), b.tolist()), dtype="int32")


def indel_similarity(a, b) -> Column:
    """2 * LCS / (len a + len b) of two strings; 1.0 when both are empty."""
    a = F.coalesce(F.col(a) if isinstance(a, str) else a, F.lit(""))
    b = F.coalesce(F.col(b) if isinstance(b, str) else b, F.lit(""))
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * lcs_length(a, b) / total)


# Ship this module's code with the UDF (by value), so Python workers need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
