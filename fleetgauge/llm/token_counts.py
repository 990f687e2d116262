"""Token counts of whole texts, by merging the pieces of many texts at once in flat arrays.

The pieces of a batch lie one after another in one array of symbols. In each round every piece
finds its lowest-ranked pair of neighbours and joins all its occurrences; pieces without a pair to
join are counted and leave the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.common import importable_on_workers, portions, text_or_empty
from fleetgauge.llm.vocabulary import Pieces, load_json, words_after_spaces

_NONE = np.int32(2**31 - 1)


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer would give, without making them."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]) -> None:
        self.size = max(vocabulary.values()) + 1
        self.single = np.array([vocabulary[bytes([b])] for b in range(256)], dtype=np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.joined = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pieces = Pieces(lambda new: self.merged_lengths([p.encode() for p in new]).tolist())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.rank[at], _NONE)

    def merged_lengths(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols are left of each piece (none of them empty) when no pair can be joined."""
        counts = np.zeros(len(pieces), dtype=np.int64)
        if not pieces:
            return counts
        symbols = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        own = np.arange(len(pieces))
        # ranks[i] belongs to the pair of symbols i and i + 1; the last symbol of a piece has none.
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), _NONE)
        ranks[np.cumsum(lengths) - 1] = _NONE
        while len(own):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == _NONE
            if done.any():
                counts[own[done]] = lengths[done]
                stay = np.repeat(~done, lengths)
                symbols, ranks = symbols[stay], ranks[stay]
                own, lengths, lowest = own[~done], lengths[~done], lowest[~done]
                if not len(own):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run such as aaa the pairs overlap: join the first, third and so on.
            new_run = np.append(True, np.diff(at) > 1)
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            ends = np.cumsum(lengths)
            symbols[at] = self.joined[ranks[at]]
            ranks[at] = ranks[at + 1]  # marks the end of a piece, where there was one
            last = np.zeros(len(symbols), dtype=bool)
            last[ends - 1] = True
            last[at] = last[at + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            lengths -= np.add.reduceat((~keep).astype(np.int64), ends - lengths)
            at -= np.arange(len(at))
            symbols, ranks, last = symbols[keep], ranks[keep], last[keep]
            changed = np.union1d(at, at[at > 0] - 1)
            inner = changed[~last[changed]]
            ranks[changed[last[changed]]] = _NONE
            ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        return counts

    def _outright(self, texts: list[str]) -> list[int]:
        """Tokens of texts or parts of texts; each special string in them is one token."""
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        counts = iter(self.pieces.of_texts(chain.from_iterable(parts)))
        return [len(own) - 1 + sum(sum(next(counts)) for _ in own) for own in parts]

    def count(self, texts: list[str]) -> list[int]:
        """The token counts of whole texts."""
        cut = [words_after_spaces(text) for text in texts]
        words = {word for _, rest in cut for word in rest}
        marked = [w for w in words if self.special.search(w)] if self.special and any(map(self.special.search, texts)) else []
        counts = self.pieces.of_words(words.difference(marked))
        counts |= zip(marked, self._outright([" " + w for w in marked]))
        firsts = self._outright([first for first, _ in cut])
        return [n + sum(map(counts.__getitem__, rest)) for n, (_, rest) in zip(firsts, cut)]


@lru_cache(maxsize=1)
def load(path: str) -> TokenCounter:
    """The counter for a tokenizer's JSON file, built once in each worker."""
    return TokenCounter(*load_json(path))


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of each row's whole ``text``.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one
    row for each row read. A null text counts as empty: no bytes, no tokens. Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(tokenizer)
        for batch in portions(batches):
            counts = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    importable_on_workers(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return (texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
            .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
