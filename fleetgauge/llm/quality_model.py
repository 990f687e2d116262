"""A classifier of text quality: a factorisation machine over hashed words, structure and metadata.

A text is a sparse vector. Its words, hashed to a fixed number of places, count by their share of the
text; measures of its structure (symbols, capitals, repeated words and lines, lengths, ...) and its
metadata each choose one place for their range of values. The machine has a weight and a short factor
for each place. Each pair of features adds the product of their factors, so that, say, repetition can
mean one thing in a short text and another in a long one. The pairs are never formed: half the square
of the factors' sum less the sum of their squares gives the same in linear time.

It learns from a bounded number of labelled texts; all texts are scored, whole, on the workers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.common import importable_on_workers, portions, text_or_empty

#: Labelled texts to learn from, at most, and the longest of them in characters.
SAMPLE, LONGEST = 8_000, 100_000
#: Places for hashed words, and for the ranges of each structure measure or metadata column.
WORD_PLACES, RANGES = 1 << 15, 32
FACTORS = 6
STEPS, ROWS_A_STEP, RATE, DECAY = 800, 64, 0.05, 2e-4

SYMBOLS = b"#$%&*+<=>@[]^_`{|}~\\/"
STOPS = b".,;:!?"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MEASURES = ["size", "words", "word_length", "symbols", "stops", "exclamations", "capitals", "digits", "distinct_words", "top_word",
            "lines", "distinct_lines", "distinct_sentences", "spaces"]


class Machine(NamedTuple):
    """``bias``, and for each place a weight (first column) and its factors."""

    bias: float
    places: np.ndarray


class Features(NamedTuple):
    """The features of several texts: places and values in one row after another, and where each text starts."""

    places: np.ndarray
    values: np.ndarray
    starts: np.ndarray


class _Words(dict):
    """Places of words, each hashed once; forgets all of them when there are more than 500,000."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        place = self[word] = xxh3_64_intdigest(word.lower()) % WORD_PLACES
        return place


_places = _Words()


def share_range(part: float, whole: float) -> int:
    """The range of a share: finer near 0, from none (0) to all."""
    return 0 if part <= 0 or whole <= 0 else max(1, min(RANGES - 1, round(RANGES - 1 + 3 * math.log2(part / whole))))


def size_range(number: float | None) -> int:
    """The range of a size: two for each power of two; the last for a missing number."""
    return RANGES - 1 if number is None or math.isnan(number) else min(RANGES - 2, round(2 * math.log2(1 + max(0, number))))


def structure(raw: bytes, words: list[bytes], counts: Counter) -> list[int]:
    """The range of each of ``MEASURES``."""
    without = lambda characters: len(raw) - len(raw.translate(None, characters))
    lines, sentences = raw.split(b"\n"), raw.replace(b"\n", b" ").split(b". ")
    n = len(words)
    return [size_range(len(raw)), size_range(n), min(RANGES - 1, round(2 * len(raw) / n)) if n else 0,
            share_range(without(SYMBOLS), len(raw)), share_range(without(STOPS), n), share_range(raw.count(b"!"), n),
            share_range(without(CAPITALS), len(raw)), share_range(without(DIGITS), len(raw)),
            share_range(n - len(counts), n), share_range(max(counts.values(), default=0), n),
            size_range(len(lines)), share_range(len(lines) - len(set(lines)), len(lines)),
            share_range(len(sentences) - len(set(sentences)), len(sentences)), share_range(raw.count(b"  "), n)]


def features(texts: Sequence[str], metadata: Sequence[Sequence[float | None]]) -> Features:
    """The features of whole texts, each with the numbers of its metadata columns."""
    places, values, starts, at = [], [], [], 0
    for k, text in enumerate(texts):
        raw = text.encode("utf-8", "replace")
        words = raw.split()
        counts = Counter(words)
        ranges = [*structure(raw, words, counts), *[size_range(column[k]) for column in metadata]]
        own = np.fromiter(map(_places.__getitem__, counts), dtype=np.int32, count=len(counts))
        times = np.sqrt(np.fromiter(counts.values(), dtype=np.float32, count=len(counts)))
        places += [own, np.array([WORD_PLACES + RANGES * i + r for i, r in enumerate(ranges)], dtype=np.int32)]
        values += [times / max(1e-9, float(np.sqrt((times ** 2).sum()))), np.full(len(ranges), 1 / math.sqrt(len(ranges)), dtype=np.float32)]
        starts.append(at)
        at += len(own) + len(ranges)
    return Features(np.concatenate(places), np.concatenate(values).astype(np.float32), np.array(starts))


def margins(machine: Machine, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """The machine's sum for each text, and the sum of its factors."""
    part = machine.places[x.places] * x.values[:, None]
    sums = np.add.reduceat(part, x.starts, axis=0)
    squares = np.add.reduceat((part[:, 1:] ** 2).sum(axis=1), x.starts)
    return machine.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums[:, 1:]


def chances(sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums.astype(np.float64), -30, 30)))


def rows_of(x: Features, rows: np.ndarray) -> Features:
    """The features of some of the texts."""
    ends = np.append(x.starts[1:], len(x.places))
    lengths = ends[rows] - x.starts[rows]
    starts = np.cumsum(lengths) - lengths
    taken = np.repeat(x.starts[rows] - starts, lengths) + np.arange(lengths.sum())
    return Features(x.places[taken], x.values[taken], starts)


def fit(x: Features, labels: np.ndarray, columns: int) -> Machine:
    """Learn from labelled texts (1 or 0) by stochastic gradients with a step size for each weight."""
    generator = np.random.default_rng(17)
    places = generator.normal(0, 0.05, (WORD_PLACES + RANGES * columns, 1 + FACTORS)).astype(np.float32)
    places[:, 0] = 0
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias, seen = math.log(share / (1 - share)), np.full_like(places, 1e-3)
    order = np.concatenate([generator.permutation(len(labels)) for _ in range(1 + STEPS * ROWS_A_STEP // len(labels))])
    for step in range(STEPS):
        rows = order[step * ROWS_A_STEP:(step + 1) * ROWS_A_STEP]
        own = rows_of(x, rows)
        found, factors = margins(Machine(bias, places), own)
        wrong = (chances(found) - labels[rows]).astype(np.float32)
        bias -= RATE * float(wrong.mean())
        which = np.repeat(np.arange(len(rows)), np.diff(np.append(own.starts, len(own.places))))
        current = places[own.places]
        slope = np.empty_like(current)
        slope[:, 0] = own.values
        slope[:, 1:] = own.values[:, None] * (factors[which] - current[:, 1:] * own.values[:, None])
        slope *= wrong[which][:, None]
        used, place = np.unique(own.places, return_inverse=True)
        total = np.stack([np.bincount(place, weights=slope[:, j], minlength=len(used)) for j in range(slope.shape[1])], axis=1)
        total = total.astype(np.float32) + DECAY * places[used]
        seen[used] += total ** 2
        places[used] -= RATE * total / np.sqrt(seen[used])
    return Machine(bias, places)


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality", metadata: Sequence[str] = ("n_chars",)) -> Machine:
    """Learn from documents with ``doc_id``, ``text`` and the numeric ``metadata`` columns, and ``labels`` with ``doc_id`` and 1 or 0.

    At most ``SAMPLE`` labels are used, in the order of a hash of their id, and of their texts those of
    up to ``LONGEST`` characters. Without any, or with labels that are null only, every score is one half.
    """
    code = F.xxhash64("doc_id").alias("code")
    chosen = (labels.filter(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("own"), F.col(label).cast("int").alias("label"), code)
              .orderBy("code", "own", "label").limit(SAMPLE))
    taken = (documents.filter(F.length(text_or_empty()) <= LONGEST).join(F.broadcast(chosen), F.col("doc_id") == F.col("own"))
             .select("code", "label", text_or_empty().alias("text"), *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)]))
    importable_on_workers(documents.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            x = features(batch.column("text").to_pylist(), [batch.column(f"m{i}").to_pylist() for i in range(len(metadata))])
            ends = [*x.starts[1:], len(x.places)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("code"), batch.column("label"), *[pa.array([part[a:b].tobytes() for a, b in zip(x.starts, ends)], pa.binary()) for part in x[:2]]],
                ["code", "label", "places", "values"])

    measured = taken.mapInArrow(measure, "code long, label int, places binary, values binary")
    found = measured.orderBy("code", "label", "places", "values").limit(SAMPLE).collect()
    columns = len(MEASURES) + len(metadata)
    if not found:
        return Machine(0.0, np.zeros((WORD_PLACES + RANGES * columns, 1 + FACTORS), dtype=np.float32))
    lengths = np.array([len(r["places"]) // 4 for r in found])
    x = Features(np.frombuffer(b"".join(r["places"] for r in found), dtype=np.int32),
                 np.frombuffer(b"".join(r["values"] for r in found), dtype=np.float32), np.cumsum(lengths) - lengths)
    return fit(x, np.array([r["label"] for r in found]), columns)


def with_score(documents: DataFrame, machine: Machine, metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """Replace ``text`` and the ``metadata`` columns by ``score``, the chance (0 to 1) that the text's label is 1.

    A null text counts as empty, and an empty text has a score too. Missing metadata has a range of its
    own. Every row gives one row; other columns, but for one named ``score``, stay.
    """
    importable_on_workers(documents.sparkSession)
    other = [c for c in documents.columns if c not in ("text", "score", *metadata)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            x = features(batch.column("text").to_pylist(), [batch.column(f"_m{i}").to_pylist() for i in range(len(metadata))])
            kept = [batch.column(i) for i in range(len(other))]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(chances(margins(machine, x)[0]))], [*other, "score"])

    rows = documents.select(*other, text_or_empty().alias("text"), *[F.col(c).cast("double").alias(f"_m{i}") for i, c in enumerate(metadata)])
    schema = documents.select(*other, F.lit(0.5).alias("score")).schema
    return rows.mapInArrow(score, schema)
