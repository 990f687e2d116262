"""Byte-level vocabularies and the cutting of texts into pieces that are encoded separately."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

import regex

#: How byte-level vocabularies of this family split a text before merging; no merge crosses a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUT = re.compile(r"(?<=\S) ")
#: White space of Unicode, each before a space.
_DOUBLE = [c + " " for c in " \n\t\r\v\f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]


def splitter(pattern: str = SPLIT_PATTERN) -> regex.Pattern:
    """The compiled split pattern, with white space as Unicode defines it (without U+001C to U+001F)."""
    return regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                         .replace(r"\s", r"\p{White_Space}"))


def words_after_spaces(text: str) -> tuple[str, list[str]]:
    """The text up to its first cut, and what follows each cut without the space at its start.

    A cut lies before a space that follows a visible character. The split pattern always ends a
    match there, so the parts can be encoded on their own, each but the first after a space, and a
    part met again needs no second encoding.
    """
    for double in _DOUBLE:
        if double in text:
            parts = _CUT.split(text)
            break
    else:
        parts = text.split(" ")
    return parts[0], parts[1:]


class Pieces:
    """What a worker knows of the pieces that the split pattern cuts words into, such as ids or counts.

    ``make`` gives the values of new pieces, all those of a portion of texts at once. When more than
    ``most`` pieces are known, those that the last portion didn't use are forgotten.
    """

    def __init__(self, make: Callable[[list[str]], Iterable], most: int = 400_000, pattern: str = SPLIT_PATTERN) -> None:
        self.make, self.most, self.matches = make, most, splitter(pattern).findall
        self.known: dict[str, Any] = {}

    def learn(self, pieces: set[str]) -> None:
        new = list(pieces.difference(self.known))
        self.known.update(zip(new, self.make(new)))
        if len(self.known) > self.most:
            self.known = {piece: self.known[piece] for piece in pieces}

    def of_texts(self, texts: Iterable[str]) -> list[list]:
        """The values of the pieces of each text, in order."""
        found = list(map(self.matches, texts))
        self.learn({piece for pieces in found for piece in pieces})
        return [list(map(self.known.__getitem__, pieces)) for pieces in found]

    def of_words(self, words: set[str]) -> dict[str, Any]:
        """For each word, as it stands after a space, the sum of its pieces' values."""
        loose = [word for word in words if not word or word[-1].isspace()]  # would run on into the next space
        joined = list(words.difference(loose))
        found = self.matches(" " + " ".join(joined)) if joined else []
        self.learn(set(found))
        known, sums, rest = self.known, {}, iter(found)
        for word in joined:
            piece = next(rest)
            value, left = known[piece], len(word) + 1 - len(piece)
            while left:
                piece = next(rest)
                value, left = value + known[piece], left - len(piece)
            sums[word] = value
        for word, values in zip(loose, self.of_texts(" " + word for word in loose)):
            sums[word] = sum(values[1:], values[0])
        return sums


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabularies kept as JSON.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


@lru_cache(maxsize=2)
def load_json(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Token ids by bytes, the merges in order of rank, and the special strings, from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    as_byte = byte_characters()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    raw = lambda token: bytes(as_byte[c] for c in token)
    vocabulary = {raw(t): i for t, i in stored["model"]["vocab"].items() if t not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
    return vocabulary, [(raw(a), raw(b)) for a, b in pairs], special
