import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from mpilake.llm.bpe import ByteLevelTokenizer
from mpilake.llm.packing import pack_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a b ", " a  b", "x\n\n y's", "é «b» “c”", "漢字 12", "a <|endoftext|> b", "a b  c", "İß", None, "it's\r\n"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_the_tokenizer_library(tokenizer):
    library, own = Tokenizer.from_file(PATH), ByteLevelTokenizer(tokenizer)
    for text in ODD:
        assert np.frombuffer(own.encode(text or ""), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_pieces_fill_sequences_without_gaps(documents, tokenizer):
    texts = ODD + [f"word{i} " * (i % 9 + 1) for i in range(80)] + ["one two three " * 400]
    rows = pack_documents(documents(texts), tokenizer, capacity=64).collect()
    library = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64))) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 2


def test_dominance_finds_exact_pairs():
    assert plan_sequences({7: 3, 3: 3, 10: 2, 5: 4}, 10).sequences == 3 + 2 + 2
    assert plan_sequences({}, 10).sequences == 0


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece(seed):
    draw = np.random.default_rng(seed)
    counts = Counter(draw.integers(1, 33, draw.integers(1, 300)).tolist())
    plan, used = plan_sequences(counts, 32), {}
    for length, count in counts.items():
        runs = sorted(r for r in plan.runs if r.length == length)
        for rank in range(count):
            run = [r for r in runs if r.rank <= rank][-1]
            turn = rank - run.rank
            place = run.offset + turn % run.each * length
            used.setdefault(run.sequence + turn // run.each, []).append((place, place + length))
    assert len(used) == plan.sequences
    for places in used.values():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= 32 and all(a[1] == b[0] for a, b in zip(places, places[1:]))


def test_empty_table(documents, tokenizer):
    assert pack_documents(documents([]), tokenizer).count() == 0
