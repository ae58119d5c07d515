import os
import random

import pytest
from tokenizers import Tokenizer

from mpilake.llm.token_counts import TokenCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "",
    " \n ",
    "It's they'll 'start !'s we're''s 'S 'Re x'",
    "123 4.5 a1b2 ½ Ⅷ",
    "ÉCOLE école ΣΟΦΟΣ İstanbul ß 漢字 😀😀 a b c\x1cd\x85e",
    "a<|endoftext|>b <|startoftext|> <|EndOfText|>",
    "x" * 5000,
    "thethethethe" * 700 + " end",
    "'",
    "s",
    "aaaaaaaa!!!!!!!!????" * 30,
    "photographs\U00032001 a \U000323af\U0001f3f4\U000e0067 b",
]


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def expected(texts):
    library = Tokenizer.from_file(PATH)
    return [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_counts_equal_those_of_the_tokenizer_library(tokenizer):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choice("aeiounrstlhdcm'é! 1") for _ in range(draw.randrange(60))) for _ in range(3000)]
    assert TokenCounter(tokenizer).count(list(texts)).tolist() == expected(texts)


def test_counts_of_a_table(documents, tokenizer):
    texts = [*ODD, None, "plain words and more plain words " * 3000]
    rows = count_tokens(documents(texts), tokenizer).collect()
    assert [r.n_tokens for r in sorted(rows)] == expected(texts)
    assert [r.n_bytes for r in sorted(rows)] == [len((t or "").encode()) for t in texts]
    assert count_tokens(documents([]), tokenizer).count() == 0
