"""Token ids of whole texts, as bytes, from the vocabulary file of a byte-level BPE tokenizer."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that one worker remembers the ids of, per cache.
CACHED_WORDS = 400_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"] for token in spec["added_tokens"]}
    byte_of = _byte_characters()
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special_ids)


class _WordIds(dict):
    """word -> little-endian 32-bit ids of ``before + word``."""

    def __init__(self, encoding: tiktoken.Encoding, before: str):
        self.encode, self.before = encoding.encode_ordinary, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = array("I", self.encode(self.before + word)).tobytes()
        return ids


class TextEncoder:
    """Encodes texts word by word with a memory of words seen.

    No token reaches across a single space or line end into the next word, so the ids of a
    text are those of its words, each with the white space before it. Only longer runs of
    white space join tokens over such a cut; texts that hold one are encoded whole. Special
    tokens of the vocabulary that stand in a text keep their own id.
    """

    joined = re.compile(r"\s\s\s|\s\s\Z")

    def __init__(self, path: str):
        self.encoding = load_encoding(path)
        self.special = re.compile("|".join(map(re.escape, self.encoding.special_tokens_set)) or r"(?!)")
        self.first, self.lines, self.spaced = (_WordIds(self.encoding, before) for before in ("", "\n", " "))

    def ids(self, text: str) -> bytes:
        if self.special.search(text):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        if self.joined.search(text):
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        parts, start = [], self.first
        for line in text.split("\n"):
            words = line.split(" ")
            parts.append(start[words[0]])
            parts.extend(map(self.spaced.__getitem__, words[1:]))
            start = self.lines
        return b"".join(parts)


@functools.cache
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    return TextEncoder(path)
