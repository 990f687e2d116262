"""The language of a text, from a linear-chain conditional random field over its words.

Each word has features: its first and last letters, its runs of two and three letters, and whether
it is in the lexicon of words frequent in one language. Their weights and those of the transitions
between neighbouring words' languages are learned from short stretches of labelled texts, joined in
random order so that the languages switch as in mixed text. Forward-backward then gives each word a
chance for each language, and a text the mean of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.common import importable_on_workers, portions

UNKNOWN = "und"
#: Labelled texts of each language to learn from, and the words of each that are used.
TEXTS_PER_LANGUAGE, WORDS_PER_TEXT = 400, 40
BUCKET_BITS = 14
ROUNDS = 60
#: Words whose scores a worker remembers; it forgets all of them when there are more.
REMEMBERED = 300_000
#: New words whose features a worker holds at once.
WORDS_AT_ONCE = 50_000


class Model(NamedTuple):
    """Weights of hashed features and of transitions, by language."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


def buckets(values: np.ndarray, kind: int) -> np.ndarray:
    """Spread 64-bit values of one kind of feature over the buckets of the weights."""
    mixed = (values ^ np.uint64(kind * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of lower-case words of letters, and the place of each one's word."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    left = np.repeat(ends, lengths) - np.arange(len(letters))
    runs = np.zeros(len(letters), dtype=np.uint64)
    found, places = [], []
    for k in (1, 2, 3):
        # A letter takes 21 bits, so that a run of three fits in one number.
        runs[:len(letters) - k + 1] |= letters[k - 1:] << np.uint64(21 * (k - 1))
        long_enough = np.flatnonzero(lengths >= k)
        found += [buckets(runs[(ends - lengths)[long_enough]], k), buckets(runs[ends[long_enough] - k], 3 + k)]
        places += [long_enough, long_enough]
        if k > 1:
            found.append(buckets(runs[left >= k], 6 + k))
            places.append(owner[left >= k])
    known = [i for i, word in enumerate(words) if word in lexicon]
    found += [buckets(np.array([xxh3_64_intdigest(words[i]) for i in known], dtype=np.uint64), 10),
              buckets(np.array([lexicon[words[i]] for i in known], dtype=np.uint64), 11)]
    places += [known, known]
    return np.concatenate(found), np.concatenate([np.asarray(own, dtype=np.int32) for own in places])


def sums(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Add up the rows that have the same place."""
    return np.column_stack([np.bincount(places, column, size) for column in rows.T])


def letters_of(word: str) -> str:
    """The letters of a word in lower case; empty if it has none."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def chances(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences that lie one after another in ``scores``, longest first.

    Returns the chance of each label at each place, and the expected transitions of all sequences.
    """
    starts = np.cumsum(lengths) - lengths
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    forward = np.empty_like(emit)
    for t, n in enumerate(active):
        at = starts[:n] + t
        own = emit[at] if t == 0 else (forward[at - 1] @ move) * emit[at]
        forward[at] = own / own.sum(axis=1, keepdims=True)
    both, moved = np.empty_like(emit), np.zeros_like(transitions)
    backward = np.ones((len(lengths), scores.shape[1]), dtype=emit.dtype)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        own = forward[at] * backward[:n]
        both[at] = own / own.sum(axis=1, keepdims=True)
        if t:
            after = emit[at] * backward[:n]
            before = after @ move.T
            scale = (forward[at - 1] * before).sum(axis=1, keepdims=True)
            moved += (forward[at - 1] / scale).T @ after * move
            backward[:n] = before / before.sum(axis=1, keepdims=True)
    return both, moved


def train(samples: list[tuple[str, list[str]]], seed: int = 7) -> Model:
    """Fit the weights to labelled word lists by gradient ascent on the likelihood."""
    languages = sorted({label for label, _ in samples})
    samples = [(languages.index(label), [w for w in map(letters_of, words) if w]) for label, words in samples]
    samples = [(label, words) for label, words in samples if words]
    counts = Counter((word, label) for label, words in samples for word in words)
    totals = Counter(word for _, words in samples for word in words)
    lexicon = {word: label for (word, label), n in sorted(counts.items()) if n >= 5 and n > 0.8 * totals[word]}
    generator = np.random.default_rng(seed)
    pieces = [(label, words[at:at + 10]) for label, words in samples for at in range(0, len(words), 10)]
    order = generator.permutation(len(pieces))
    words = [w for i in order for w in pieces[i][1]]
    labels = np.array([pieces[i][0] for i in order for _ in pieces[i][1]], dtype=np.int64)
    lengths = np.full(-(-len(words) // 50), 50)
    if len(lengths):
        lengths[-1] = len(words) - 50 * (len(lengths) - 1)
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    found, owner = features(list(distinct), lexicon)
    place = np.fromiter(map(distinct.__getitem__, words), dtype=np.int64, count=len(words))
    k = len(languages)
    weights, transitions = np.zeros((1 << BUCKET_BITS, k)), np.zeros((k, k))
    truth = np.eye(k)[labels]
    inner = np.ones(len(words), dtype=bool)
    inner[np.cumsum(lengths)[:-1]] = False
    seen = np.zeros((k, k))
    np.add.at(seen, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
    steps, moves = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(ROUNDS if len(words) else 0):
        both, moved = chances(sums(weights[found], owner, len(distinct))[place], lengths, transitions)
        missing = sums(truth - both, place, len(distinct))
        slope = sums(missing[owner], found, len(weights)) - 0.1 * weights
        steps += slope**2
        weights += 0.2 * slope / np.sqrt(steps)
        slope = seen - moved
        moves += slope**2
        transitions += 0.2 * slope / np.sqrt(moves)
    return Model(languages, lexicon, weights.astype(np.float32), transitions.astype(np.float32))


def learn(labelled: DataFrame, label: str = "lang", key: str = "doc_id") -> Model:
    """Fit a model to a sample of rows with a text and a label.

    The sample has about TEXTS_PER_LANGUAGE texts of each language, chosen by a hash of ``key``, and
    WORDS_PER_TEXT words in a row of each, from a place that the hash chooses, whatever the size of the table.
    """
    known = labelled.filter(F.col(label).isNotNull() & F.col("text").isNotNull()).select(label, key, "text")
    shares = known.groupBy(label).agg((TEXTS_PER_LANGUAGE / F.count(F.lit(1))).alias("share")).withColumnRenamed(label, "_label")
    code = F.xxhash64(key, F.lit("sample"))
    chosen = known.join(F.broadcast(shares), F.col(label) == F.col("_label")).filter(F.pmod(code, F.lit(1 << 30)) < F.col("share") * (1 << 30))
    words = F.split("text", r"\s+")
    stretch = F.transform(F.array(words), lambda w: F.slice(
        w, (F.pmod(F.shiftright(code, 30), F.greatest(F.size(w) - WORDS_PER_TEXT, F.lit(1))) + 1).cast("int"), WORDS_PER_TEXT))[0]
    rows = chosen.select(label, F.transform(stretch, lambda w: F.substring(w, 1, 40)).alias("words")).collect()
    return train(sorted((str(r[0]), r[1]) for r in rows))


class Tagger:
    """Scores texts with a model; remembers the scores of words."""

    def __init__(self, model: Model) -> None:
        self.model, self.words = model, {}
        self.scores = np.zeros((1, len(model.languages)), dtype=np.float32)

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > REMEMBERED:
            self.words, self.scores = {}, self.scores[:1]
        new = [w for w in words if w not in self.words]
        scores = [self.scores]
        place = len(self.scores)
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start:start + WORDS_AT_ONCE]
            letters = list(map(letters_of, part))
            spelled = [own for own in letters if own]
            for word, own in zip(part, letters):
                self.words[word] = place if own else 0
                place += bool(own)
            if spelled:
                found, owner = features(spelled, self.model.lexicon)
                scores.append(sums(self.model.weights[found], owner, len(spelled)).astype(np.float32))
        self.scores = np.concatenate(scores)

    def tag(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text and the mean chance of its words for it."""
        split = [text.split() for text in texts]
        needed = {w for words in split for w in words}
        self._learn(needed)
        if not all(w in self.words for w in needed):
            self._learn(needed)
        places = [np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words)) for words in split]
        places = [own[own > 0] for own in places]
        order = sorted((i for i, own in enumerate(places) if len(own)), key=lambda i: -len(places[i]))
        out = [(UNKNOWN, 0.0)] * len(texts)
        if order:
            lengths = np.array([len(places[i]) for i in order])
            both, _ = chances(self.scores[np.concatenate([places[i] for i in order])], lengths, self.model.transitions)
            means = np.add.reduceat(both, np.cumsum(lengths) - lengths, dtype=np.float64) / lengths[:, None]
            for i, own in zip(order, means):
                out[i] = self.model.languages[int(own.argmax())], float(min(1.0, own.max()))
        return out


def with_language(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to all rows, from the whole ``text`` alone; all columns stay.

    A null text, or one without a letter, gets ``und`` and a score of 0, as does every text if the
    model has learned no language. Columns that have these two names are replaced.
    """
    importable_on_workers(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value)
        for batch in portions(batches):
            texts = batch.column("text").fill_null("").to_pylist()
            found = tagger.tag(texts) if shared.value.languages else [(UNKNOWN, 0.0)] * len(texts)
            languages, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             [*kept, "lang_pred", "score"])

    rows = documents.select(*kept)
    return rows.mapInArrow(tag, rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
