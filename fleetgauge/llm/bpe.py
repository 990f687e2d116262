"""Byte-level BPE: encode whole texts by a table of token ranks, and decode the ids again.

Each match of the split pattern is looked up in two tiers. A minimal perfect hash resolves matches
that are tokens themselves. The others start as single bytes in a linked list, and a heap of
neighbouring pairs joins the pair of the lowest rank, the leftmost first, until no pair is a token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.common import importable_on_workers, portions, text_or_empty
from fleetgauge.llm.vocabulary import SPLIT_PATTERN, Pieces, load_ranks, words_after_spaces

#: Pairs of tokens that a worker remembers; it forgets all of them when there are more.
PAIRS = 300_000
_MASK = (1 << 64) - 1


class TokenTable:
    """A minimal perfect hash of a vocabulary: as many slots as tokens, each token in a slot of its own.

    A token's hash names a bucket. A bucket with several tokens keeps a number that, mixed into
    their hashes, sends each to a free slot; a bucket with one token names its slot directly.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        n = self.size = len(ranks)
        self.tokens: list[bytes | None] = [None] * n
        self.ranks = [0] * n
        self.shift = [0] * n
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for token in ranks:
            code = xxh3_64_intdigest(token)
            buckets.setdefault(code % n, []).append((code, token))
        alone = []
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                alone.append((bucket, members[0][1]))
                continue
            shift = 1
            while True:
                slots = {self._slot(code, shift) for code, _ in members}
                if len(slots) == len(members) and all(self.tokens[s] is None for s in slots):
                    break
                shift += 1
            self.shift[bucket] = shift
            for code, token in members:
                self._put(self._slot(code, shift), token, ranks[token])
        free = (s for s in range(n) if self.tokens[s] is None)
        for (bucket, token), slot in zip(alone, list(free)):
            self.shift[bucket] = -1 - slot
            self._put(slot, token, ranks[token])

    def _slot(self, code: int, shift: int) -> int:
        return ((code ^ (shift * 0x9E3779B97F4A7C15 & _MASK)) * 0xD6E8FEB86659FD93 & _MASK) % self.size

    def _put(self, slot: int, token: bytes, rank: int) -> None:
        self.tokens[slot], self.ranks[slot] = token, rank

    def rank(self, token: bytes) -> int:
        """The token's rank, or -1 if the vocabulary doesn't have it."""
        code = xxh3_64_intdigest(token)
        shift = self.shift[code % self.size]
        slot = -1 - shift if shift < 0 else self._slot(code, shift)
        return self.ranks[slot] if self.tokens[slot] == token else -1


class ByteBpe:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.table = TokenTable(ranks)
        self.token_bytes = {i: token for token, i in ranks.items()}
        self.decimal = {i: str(i) for i in self.token_bytes}
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.pairs: dict[int, int] = {}
        self.pieces = Pieces(lambda new: map(self._piece, new), pattern=pattern)

    def _pair(self, pair: int) -> int:
        """Look up the rank of two tokens joined, given as left << 32 | right; -1 if they are no token."""
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        joined = self.token_bytes[pair >> 32] + self.token_bytes[pair & 0xFFFFFFFF]
        rank = self.pairs[pair] = self.table.rank(joined)
        return rank

    def _piece(self, text: str) -> tuple[int, ...]:
        piece = text.encode()
        rank = self.table.rank(piece)
        return (rank,) if rank >= 0 else tuple(self.merge(piece))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token itself."""
        known, look_up = self.pairs.get, self._pair
        ids = [self.single[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks, heap = [-1] * n, []  # ranks[i]: of the pair that starts at i; in the heap, rank << 32 | i
        for i in range(n - 1):
            pair = ids[i] << 32 | ids[i + 1]
            rank = known(pair)
            if rank is None:
                rank = look_up(pair)
            if rank >= 0:
                ranks[i] = rank
                heap.append(rank << 32 | i)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            if ranks[i] != rank:
                continue  # one of the two was joined to another meanwhile
            gone = after[i]
            ids[i], ids[gone], ranks[gone] = rank, -1, -1
            right = after[i] = after[gone]
            left = before[i]
            ranks[i] = -1
            if right < n:
                before[right] = i
                pair = rank << 32 | ids[right]
                joined = known(pair)
                if joined is None:
                    joined = look_up(pair)
                if joined >= 0:
                    ranks[i] = joined
                    heappush(heap, joined << 32 | i)
            if left >= 0:
                pair = ids[left] << 32 | rank
                joined = known(pair)
                if joined is None:
                    joined = look_up(pair)
                ranks[left] = joined
                if joined >= 0:
                    heappush(heap, joined << 32 | left)
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each whole text; special strings are ordinary text."""
        cut = [words_after_spaces(text) for text in texts]
        words = self.pieces.of_words({word for _, rest in cut for word in rest})
        for first, (_, rest) in zip(self.pieces.of_texts(first for first, _ in cut), cut):
            yield list(chain(*first, chain.from_iterable(map(words.__getitem__, rest))))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=1)
def load(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder for a file of ranks, built once in each worker."""
    return ByteBpe(load_ranks(path), pattern)


def encode_documents(documents: DataFrame, ranks: str, with_ids: bool = False, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode each row's whole ``text`` and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, one space between),
    ``decoded_sha256`` and, on request, the ``ids``, one row for each row read. A null text counts
    as empty and has no tokens. Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks, pattern)
        for batch in portions(batches):
            rows = []
            for ids in bpe.encode(batch.column("text").to_pylist()):
                written = " ".join(map(bpe.decimal.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(written.encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest(), *[ids] * with_ids))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())])]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    importable_on_workers(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
