"""Best-fit packing of tokenized documents into training sequences of a fixed capacity.

Documents longer than the capacity are cut into full pieces, a shorter one first. What then
matters for packing is only how many pieces there are of each length, a table with at most one row
for each length up to the capacity. ``plan`` packs that table: pieces above a third of the capacity
can share a sequence with at most one other such piece, so they are matched in pairs, the longest
with the longest partner that fits; smaller pieces then go, longest first, into the tightest gap.
Spark numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm.common import ROW, importable_on_workers, number_within, portions, text_or_empty
from fleetgauge.llm.vocabulary import SPLIT_PATTERN, load_json
from fleetgauge.session import written

CAPACITY = 1024


class Run(NamedTuple):
    """Pieces ``first`` to ``last`` of a length go ``each`` to a sequence, from sequence ``sequence`` and offset ``offset`` on."""

    length: int
    first: int
    last: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places for ``counts`` pieces by length, as few sequences as the matching and best fit find."""
    left = {n: c for n, c in counts.items() if c > 0}
    runs: list[Run] = []
    taken = dict.fromkeys(left, 0)
    gaps: list[tuple[int, int, int]] = []  # free tokens, first sequence, number of sequences
    sequences = 0

    def put(length: int, number: int, sequence: int, each: int, offset: int) -> None:
        runs.append(Run(length, taken[length], taken[length] + number - 1, sequence, each, offset))
        taken[length] += number
        left[length] -= number

    def leave(free: int, sequence: int, number: int) -> None:
        if free and number:
            insort(gaps, (free, sequence, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else 0
        if partner == longest and left[longest] == 1:
            partner = large[at - 1] if at else 0
        if partner == longest:
            pairs = left[longest] // 2
            put(longest, 2 * pairs, sequences, 2, 0)
        else:
            pairs = min(left[longest], left[partner]) if partner else left[longest]
            put(longest, pairs, sequences, 1, 0)
            if partner:
                put(partner, pairs, sequences, 1, longest)
        leave(capacity - longest - partner, sequences, pairs)
        sequences += pairs
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                free, sequence, number = gaps.pop(at)
            else:
                free, sequence = capacity, sequences
                number = -(-left[length] // (capacity // length))
                sequences += number
            each = free // length
            full = min(number, left[length] // each)
            if full:
                put(length, full * each, sequence, each, capacity - free)
                leave(free - each * length, sequence, full)
            rest = left[length]
            if full < number and rest:
                put(length, rest, sequence + full, rest, capacity - free)
                leave(free - rest * length, sequence + full, 1)
                full += 1
            leave(free, sequence + full, number - full)
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces with ``_row`` and ``length`` (1 to capacity).

    Only the count of pieces of each length, at most ``capacity`` rows, comes to the driver, and the
    plan made of it, a few runs for each length, is broadcast. Full pieces fill a sequence alone.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.filter(F.col("length") < capacity)
              .groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = spark.createDataFrame([tuple(r) for r in plan(counts, capacity)],
                                 "length long, first long, last long, sequence long, each long, at long")
    numbered = number_within(pieces.filter(F.col("length") < capacity), ["length"], "number")
    within = F.col("number") - F.col("first")
    packed = (numbered.join(F.broadcast(runs), "length")
              .filter(F.col("number").between(F.col("first"), F.col("last")))
              .withColumn("sequence_id", 2 * (F.col("sequence") + F.expr("(number - first) div each")) + 1)
              .withColumn("offset", F.col("at") + within % F.col("each") * F.col("length")))
    full = (pieces.filter(F.col("length") == capacity)
            .withColumn("sequence_id", 2 * F.col(ROW)).withColumn("offset", F.lit(0).cast("long")))
    columns = [*pieces.columns, "sequence_id", "offset"]
    return packed.select(columns).unionByName(full.select(columns))


@lru_cache(maxsize=1)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder for a byte-level vocabulary kept as JSON; its special strings keep their ids inside texts."""
    vocabulary, _, special = load_json(path)
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=special)


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The token ids of a whole text.

    The faster encoder can't cut about a million white-space characters in a row. It then raises an
    error, and the tokenizer's own library, which gives the same ids, takes the text.
    """
    try:
        return encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(tokenizer_of(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize ``doc_id`` and ``text``, end each document with ``end_id`` and cut it where it exceeds the capacity.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    on request, the ``ids``. A null text counts as empty and gives one piece with the end id alone.
    Rows that repeat a document are documents of their own. Other columns are left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
        for batch in portions(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(token_ids(text, tokenizer), np.uint32(end_id)).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    own = ids[a:b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(own.tobytes()), *[own.tolist()] * with_ids))
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    importable_on_workers(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack whole documents: one row for each piece, with its sequence and offset there."""
    pieces = token_pieces(documents, tokenizer, end_id, capacity, with_ids)
    return pack(written(pieces.withColumn(ROW, F.monotonically_increasing_id()), "token_pieces"), capacity).drop(ROW)
