"""Byte-level BPE encoding of whole texts from a tokenizer file, with a memory of words seen before."""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

#: How byte-level tokenizers split a text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Parts remembered at a time.
REMEMBERED = 800_000


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and the byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer(dict):
    """Maps what stands between two spaces to its ids (unsigned 32-bit), encoding it when first asked for.

    A space before anything but white space always begins a new word, so texts without doubled or final spaces
    can be put together from such parts; other texts are encoded as they are.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self._words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._apart = re.compile("|".join([r" (?:\s|\Z)", *map(re.escape, special)])).search

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        encode = self._words._encode_single_piece if part.isalpha() else self._words.encode_ordinary
        ids = self[part] = array("I", encode(" " + part)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. Special tokens written out in it get their own ids."""
        if self._apart(text):
            return array("I", self._words.encode(text, allowed_special="all")).tobytes()
        first, *parts = text.split(" ")
        return array("I", self._words.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, parts))
