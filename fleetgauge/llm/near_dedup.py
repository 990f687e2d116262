"""Near-duplicate documents, by an inverted join on the coordinates of minhash signatures.

A document's signature has ``COORDINATES`` coordinates; two documents of similarity s agree in each
with chance s ** ROWS. Documents are posted under each coordinate and its value. Pairs that agree in
at least ``MATCHES`` coordinates are of interest, and such a pair must meet in one of the first
``COORDINATES - MATCHES + 1``, so only those are posted. At a similarity of 0.75 a pair is missed
with a chance under one in 100,000.

A posting list isn't turned into pairs. All its documents join the circle of its first one, so two
documents that meet in any list share a circle, and lists with the same first document are merged.
Circles are cut into blocks of bounded size. In each block agreeing coordinates are counted on the
signatures alone; only texts with a partner of ``MATCHES`` or more are fetched and compared on their
full shingle sets, and a block returns only enough links to hold its groups together.

A circle of more than one block is first dealt out ``DEALS`` times, its first document in every
block, which links a large group of near copies at a cost in proportion to its size. What is left to
compare are pairs of different groups, so afterwards all blocks of such a circle meet, except those
of one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.common import importable_on_workers, portions, text_or_empty
from fleetgauge.llm.shingles import shingle_set, signature, text_key, words_of
from fleetgauge.operators.graph import components
from fleetgauge.session import written

COORDINATES, ROWS, MATCHES = 32, 3, 3
#: Similarity from which documents are linked, in hundredths.
PERCENT = 75
#: Documents of a circle that are compared with each other or with as many others at once.
BLOCK = 400
#: Times that a circle of several blocks is dealt out anew before its groups are compared with each other.
DEALS = 2


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``code`` (of the exact text), ``key`` (of the word sequence), ``n_shingles`` and ``signature`` (null without words)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keys, sizes, signed = [], [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                shingles = shingle_set(words)
                keys.append(text_key(words))
                sizes.append(len(shingles))
                signed.append(signature(shingles, COORDINATES, ROWS).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("code"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(signed, pa.list_(pa.int64()))], ["doc_id", "code", "key", "n_shingles", "signature"])

    importable_on_workers(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("text").alias("code"), text_or_empty().alias("text"))
    return texts.mapInArrow(sign, f"doc_id {kind}, code long, key binary, n_shingles long, signature array<long>")


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join the same groups as all pairs with 100 * intersection >= percent * union.

    Only shingles that at least two sets hold count towards intersections; they are multiplied as
    columns of a 0/1 matrix, a part of the columns at a time.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, len(shared), 8192):
        first, last = np.searchsorted(column, [at, at + 8192])
        holds = np.zeros((len(sets), min(8192, len(shared) - at)), dtype=np.float32)
        holds[owner[first:last], column[first:last] - at] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - common
    near = 100 * common >= percent * union
    links, left = [], np.ones(len(sets), dtype=bool)
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            i = reached.pop()
            new = np.flatnonzero(near[i] & left)
            left[new] = False
            links += [(i, int(j)) for j in new]
            reached += new.tolist()
    return links


def agreements(signatures: np.ndarray) -> np.ndarray:
    """In how many coordinates each two of some signatures (one a row) agree."""
    counts = np.zeros((len(signatures), len(signatures)), dtype=np.uint8)
    for values in signatures.T:
        counts += values[:, None] == values
    return counts


def _with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that agree in ``MATCHES`` coordinates with one of another group in their block; rows come sorted by block."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            fields.update({f.name: f.type for f in batch.schema})
            yield from zip(*(batch.column(c).to_pylist() for c in (*kept, "group", "signature")))

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, fields[n]) for n, c in zip(kept, zip(*found))], kept)

    kept, fields, found = ["block", "key", "doc_id", "code"], {}, []
    for _, block in groupby(rows(), itemgetter(0)):
        members = list(block)
        _, group = np.unique([m[4] for m in members], return_inverse=True)
        alike = agreements(np.array([m[5] for m in members])) >= MATCHES
        alike &= group[:, None] != group
        found += [members[i][:4] for i in np.flatnonzero(alike.any(axis=1))]
        if len(found) > 10_000:
            yield batch_of(found)
            found = []
    if found:
        yield batch_of(found)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each block on their full sets; rows come sorted by block."""
    rows = (row for batch in portions(batches) for row in zip(*(batch.column(c).to_pylist() for c in ("block", "key", "text"))))
    for _, block in groupby(rows, itemgetter(0)):
        keys, sets = zip(*((key, shingle_set(words_of(text))) for _, key, text in block))
        found = linked_sets(sets)
        yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i, _ in found], pa.binary()),
                                          pa.array([keys[j] for _, j in found], pa.binary())], ["a", "b"])


def links_within(blocks: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` that join the near duplicates of different ``group`` in each ``block`` of ``key``."""
    kind = classes.schema["doc_id"].dataType.simpleString()
    signed = blocks.join(classes, "key").select("block", "key", "doc_id", "code", "group", "signature")
    wanted = (signed.repartition("block").sortWithinPartitions("block")
              .mapInArrow(_with_partner, f"block long, key binary, doc_id {kind}, code long"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("code"), "text").filter("text IS NOT NULL")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["code"] == wanted["code"])
    rows = texts.join(wanted, same).select("block", "key", "text")
    return rows.repartition("block").sortWithinPartitions("block", "key").mapInArrow(_compare, "a binary, b binary")


def dealt_blocks(circles: DataFrame) -> DataFrame:
    """Each circle (``first``, ``key`` and its number of ``parts``) in blocks that all hold its first document."""
    deals = F.explode(F.sequence(F.lit(1), F.when(F.col("parts") > 1, DEALS).otherwise(1)))
    own = F.array(F.pmod(F.xxhash64("key", "deal"), F.col("parts")))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    part = F.explode(F.when(F.col("key") == F.col("first"), everywhere).otherwise(own))
    return (circles.withColumn("deal", deals).withColumn("part", part)
            .select("key", F.col("key").alias("group"), F.xxhash64("first", "deal", "part").alias("block")))


def blocks_between_groups(circles: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks in which all pairs of different groups meet, for the circles of more than one part.

    Groups that fill a part have parts of their own, which never meet each other; the others share parts.
    """
    wide = (circles.filter("parts > 1").join(groups, F.col("key") == F.col("node"), "left")
            .select("first", "key", F.coalesce("component", "key").alias("group")))
    wide = written(wide, "wide_circles")
    sizes = wide.groupBy("first", "group").agg(F.count(F.lit(1)).alias("n"))
    sizes = written(sizes.withColumn("owner", F.when(F.col("n") >= BLOCK, F.col("group")).otherwise(F.lit(b""))), "group_sizes")
    circle = Window.partitionBy("first")
    parts = (sizes.groupBy("first", "owner").agg(F.ceil(F.sum("n") / BLOCK).alias("parts"))
             .withColumn("total", F.sum("parts").over(circle))
             .withColumn("start", F.sum("parts").over(circle.orderBy("owner")) - F.col("parts")))
    places = written(sizes.join(parts, ["first", "owner"]).drop("n"), "group_places")
    met = F.filter(F.sequence(F.lit(0).cast("long"), F.col("total") - 1), lambda other: (
        F.col("owner") == F.lit(b"")) | (other < F.col("start")) | (other >= F.col("start") + F.col("parts")))
    return (wide.join(places, ["first", "group"])
            .withColumn("part", F.col("start") + F.pmod(F.xxhash64("key"), F.col("parts"))).withColumn("other", F.explode(met))
            .select("key", "group", F.xxhash64("first", F.least("part", "other"), F.greatest("part", "other")).alias("block")))


def near_groups(documents: DataFrame, signed: DataFrame) -> DataFrame:
    """The group (``component``) of each word-sequence key (``node``) that has near duplicates, each link confirmed on full sets."""
    first = F.min_by(F.struct("doc_id", "code"), F.struct("doc_id", "code")).alias("copy")
    classes = signed.filter("signature IS NOT NULL").groupBy("key").agg(first, F.first("signature").alias("signature"))
    classes = written(classes.select("key", "copy.*", "signature"), "text_classes")
    posted = classes.select("key", F.posexplode(F.slice("signature", 1, COORDINATES - MATCHES + 1)).alias("coordinate", "value"))
    lists = posted.groupBy("coordinate", "value").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first != last")
    circles = written(posted.join(lists.drop("last"), ["coordinate", "value"]).select("first", "key").distinct(), "circles")
    parts = written(circles.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")), "circle_sizes")
    circles = circles.join(parts, "first")
    groups = components(links_within(dealt_blocks(circles), classes, documents))
    between = links_within(blocks_between_groups(circles, groups), classes, documents)
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(between))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near duplicates of each row.

    Returns ``doc_id``, ``code`` (a hash of the exact text), ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``first_code``, the smallest code among that id's texts in the
    group. Texts without words have no shingles and a group of their own, as has a text that nothing
    resembles. Rows with equal words are always in one group, repeated rows included. A null id counts
    as larger than all others. Other columns are left out.
    """
    signed = written(signatures(documents), "signatures")
    groups = near_groups(documents, signed)
    placed = (signed.drop("signature").join(groups, F.col("key") == F.col("node"), "left")
              .withColumn("group", F.coalesce("component", "key")).filter("n_shingles > 0"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "code")
    least = placed.groupBy("group").agg(F.min(order).alias("least"))
    linked = placed.join(least, "group").select("doc_id", "code", "n_shingles", F.col("least.doc_id").alias("component_id"),
                                                F.col("least.code").alias("first_code"))
    alone = signed.filter("n_shingles = 0").select("doc_id", "code", "n_shingles", F.col("doc_id").alias("component_id"),
                                                   F.col("code").alias("first_code"))
    return linked.union(alone)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates; all columns stay.

    A row that repeats the id and text of another is dropped too.
    """
    kept = (near_duplicates(documents).filter(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("code") == F.col("first_code")))
            .select("doc_id", "code").distinct())
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_code"))
    joined = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("code") == F.col("text_code")))
    return joined.dropDuplicates(["id", "text_code"]).select("document.*")
