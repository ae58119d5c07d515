"""Token counts from a BPE vocabulary compiled to a deterministic transducer.

The transducer reads the bytes of words, the last byte of each marked, and every transition carries by how much
the number of tokens grows. A state holds what later bytes can still change: for each place where a token that
reaches past the end could begin, the token before it and how many tokens the text has up to there. States are
built when a text first reaches them. A word's end leads back to the first state from anywhere, so a chunk of
text with a word end maps all states to one; chunks are therefore read side by side and their maps composed.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.llm.bpe import byte_letters

#: Symbols that are read side by side, and text characters handled at a time.
CHUNK, TOGETHER = 256, 1 << 22

#: States kept at a time; beyond that the transducer is built anew as texts need it.
STATES = 120_000

SPACE, LETTER, NUMBER, OTHER = range(4)


def character_classes() -> np.ndarray:
    """White space, letter, number or other for each code point up to the last plane with letters."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x40000)], np.uint8)
    table[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return table


class Transducer:
    """The merge rules of a word-level BPE vocabulary as a transducer over bytes (plus 256: last of a word)."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        letters, suffix = byte_letters(), spec["model"]["end_of_word_suffix"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        tokens = [t for t in spec["model"]["vocab"] if t not in self.special]
        number = {t: i for i, t in enumerate(tokens)}
        self._merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]):
            pair = number[left], number[right]
            self._merges.setdefault(pair, rank)
            self._parts.setdefault(number[left + right], (*pair, rank))
        self._children: list[dict[int, int]] = [{}]
        self._token: list[int | None] = [None]
        for text, token in number.items():
            symbols = [letters[c] for c in text.removesuffix(suffix)]
            if text.endswith(suffix):
                symbols[-1] += 256
            node = 0
            for symbol in symbols:
                node = self._children[node].setdefault(symbol, len(self._token))
                if node == len(self._token):
                    self._children.append({})
                    self._token.append(None)
            self._token[node] = token
        self._fits: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all states but the first."""
        first = ((0, None, 0),)
        self._states, self._numbers = [first], {first: 0}
        self._column, self._used = np.full(512, -1, np.int16), []
        self.table = np.full((1024, 64), -1, np.int32)

    def columns(self, symbols: np.ndarray) -> np.ndarray:
        """The table's column of each symbol; symbols get one when they first occur."""
        for symbol in np.flatnonzero(np.bincount(symbols, minlength=512)):
            if self._column[symbol] < 0:
                self._column[symbol] = len(self._used)
                self._used.append(int(symbol))
        if (more := len(self._used) - self.table.shape[1]) > 0:
            self.table = np.pad(self.table, ((0, 0), (0, more + 32)), constant_values=-1)
        return self._column[symbols]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side of a token while it is merged, and the rank that ends each."""
        found, until = [(token, np.inf)], np.inf
        while token in self._parts:
            until = self._parts[token][2]
            token = self._parts[token][side]
            found.append((token, until))
        return found

    def fits(self, before: int, token: int) -> bool:
        """Whether the two stay apart: no merge across their border comes before those inside them."""
        known = self._fits.get((before, token))
        if known is None:
            known = not any(
                (rank := self._merges.get((a, b))) is not None and rank < until_a and rank <= until_b
                for a, until_a in self._edge(before, 1)
                for b, until_b in self._edge(token, 0)
            )
            self._fits[before, token] = known
        return known

    def _whole(self, token: int) -> bool:
        """Whether merging a token's own bytes gives the token."""
        return token not in self._parts or self.fits_inside(*self._parts[token])

    def fits_inside(self, left: int, right: int, rank: int) -> bool:
        """Whether nothing crosses the border of two parts before they merge with each other."""
        return self._whole(left) and self._whole(right) and not any(
            (r := self._merges.get((a, b))) is not None and r < min(rank, until_a) and r <= until_b
            for a, until_a in self._edge(left, 1)
            for b, until_b in self._edge(right, 0)
        )

    def build(self, state: int, column: int) -> None:
        """Build one transition: the next state's number times 256, plus 128 and the growth in tokens."""
        symbol = self._used[column]
        last, growth, still = None, 0, []
        for node, before, count in self._states[state]:
            node = self._children[node].get(symbol)
            if node is None:
                continue
            token = self._token[node]
            if last is None and token is not None and (before is None or self.fits(before, token)) and self._whole(token):
                last, growth = token, count + 1
            if self._children[node]:
                still.append((node, before, count))
        if last is None:
            raise ValueError(f"the vocabulary has no token for byte {symbol % 256}")
        following = 0
        if symbol < 256:
            key = (*((node, before, count - growth) for node, before, count in still), (0, last, 0))
            following = self._numbers.setdefault(key, len(self._states))
            if following == len(self._states):
                self._states.append(key)
                if following == len(self.table):
                    self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, column] = following * 256 + 128 + growth

    def run(self, columns: np.ndarray, start: np.ndarray, stop: np.ndarray, state: np.ndarray, growth: np.ndarray) -> np.ndarray:
        """Read spans of a text side by side from given states; note each symbol's growth and return the last states."""
        order = np.argsort(start - stop, kind="stable")
        start, length, state = start[order], (stop - start)[order], state[order].copy()
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        for step, count in enumerate(active):
            at = start[:count] + step
            read = columns[at]
            packed = self.table[state[:count], read]
            missing = np.flatnonzero(packed < 0)
            if len(missing):
                for pair in np.unique(state[missing].astype(np.int64) * 512 + read[missing]).tolist():
                    self.build(pair // 512, pair % 512)
                packed[missing] = self.table[state[missing], read[missing]]
            growth[at] = (packed & 255) - 128
            state[:count] = packed >> 8
        out = np.empty_like(state)
        out[order] = state
        return out

    def growths(self, symbols: np.ndarray) -> np.ndarray:
        """By how many tokens each symbol lengthens the text so far."""
        growth = np.zeros(len(symbols), np.int8)
        columns = self.columns(symbols)
        start = np.arange(0, len(symbols), CHUNK)
        stop = np.minimum(start + CHUNK, len(symbols))
        word_ends = np.append(np.flatnonzero(symbols >= 256) + 1, len(symbols) + 1)
        cut = word_ends[np.searchsorted(word_ends, start, "right")]
        constant = cut <= stop  # the chunk's map leads from any state to one
        cut = np.minimum(cut, stop)
        leaves = self.run(columns, cut, stop, np.zeros(len(start), np.int64), growth)
        enters, known, done = np.zeros(len(start) + 1, np.int64), np.zeros(len(start) + 1, bool), np.zeros(len(start), bool)
        known[0] = True
        enters[1:][constant], known[1:][constant] = leaves[constant], True
        while len(ready := np.flatnonzero(known[:-1] & ~done)):
            after = self.run(columns, start[ready], cut[ready], enters[ready], growth)
            done[ready] = True
            through = ~constant[ready]
            enters[ready[through] + 1], known[ready[through] + 1] = after[through], True
        return growth


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file's library does, without begin and end tokens."""

    def __init__(self, tokenizer: str):
        self._transducer = Transducer(tokenizer)
        self._classes = character_classes()
        self._special = re.compile("|".join(map(re.escape, self._transducer.special)) or r"(?!)")

    def _normal(self, text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form
        return text.lower()

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The marked bytes of all words of normalised texts, and where texts begin.

        Words are contractions, runs of letters, single numbers, and runs of anything else but white space.
        """
        joined = " ".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        kind = np.where(codes < len(self._classes), self._classes[np.minimum(codes, len(self._classes) - 1)], OTHER)
        begins = np.ones(len(codes) + 3, bool)
        begins[1 : len(codes)] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
        mark = np.flatnonzero((codes == ord("'")) & begins[: len(codes)])
        one, two = codes[np.minimum(mark + 1, len(codes) - 1)], codes[np.minimum(mark + 2, len(codes) - 1)]
        for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
            own = mark[(one == ord(ending[0])) & ((two == ord(ending[-1])) | (len(ending) == 1))]
            begins[own + 1] = False
            begins[own + 1 + len(ending)] = True
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        last = np.zeros(len(data) + 1, bool)
        last[place[np.flatnonzero(begins[: len(codes) + 1])] - 1] = True
        word = np.repeat(kind != SPACE, np.diff(place))
        marked = data.astype(np.int16) + 256 * last[:-1]
        ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return marked[word], np.concatenate([[0], np.cumsum(word)])[place[ends]]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. Special tokens written out in a text count as one each."""
        special = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if "<" in text or not self._special.pattern.startswith("<"):
                texts[i], special[i] = self._special.subn(" ", text)
        symbols, offset = self.symbols([self._normal(t) for t in texts])
        if len(self._transducer._states) > STATES:
            self._transducer.clear()
        total = np.concatenate([[0], np.cumsum(self._transducer.growths(symbols), dtype=np.int64)])
        return special + np.diff(total[offset])


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the text of a tokenizer file with a word-level BPE vocabulary. Null texts count as empty and
    have no tokens. An empty table gives no rows; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shipped.value)
        for batch in batches:
            found, held, size = [np.zeros(0, np.int64)], [], 0
            for text in batch.column(2).to_pylist():
                held.append(text or "")
                size += len(held[-1])
                if size > TOGETHER:
                    found.append(counter.count(held))
                    held, size = [], 0
            found.append(counter.count(held))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(found))], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.select(id_col, size, text_col).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
