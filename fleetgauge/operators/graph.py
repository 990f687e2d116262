"""Graph operators, as iterated joins that go on until nothing changes.

Every round writes its result to the shared folder and the next one reads it
back, so lineage stays short, nothing piles up in memory and a lost executor
costs a read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetgauge.session import written

#: Nodes of a task of ``through_sources``, and numbers that it holds at once in each of its arrays.
NODES, CELLS = 8192, 4_000_000


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a`` and ``b``, a sortable type) can reach.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest of
    them. Chains shorten with every round, so rounds grow with the logarithm of the longest chain.
    Edges are only joined with one minimum for each node, which Spark can split for a node with many
    edges. Returns ``node`` and ``component``; nodes without an edge, or with NULL, have no row.
    """
    def larger(e: DataFrame) -> DataFrame:
        return e.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()

    current, before = written(larger(edges), "edges"), None
    while True:
        code = F.xxhash64("u", "v").cast("decimal(38,0)")
        state = current.agg(F.count(F.lit(1)).alias("n"), F.sum(code).alias("codes")).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = current.union(current.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        hung = larger(both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))
        below = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(below, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        current = written(larger(moved.union(below.select("u", "m"))), "edges")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst``. Returns (id, component).
    """
    found = components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return (nodes.select("id").distinct().join(found, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def numbered_sources(sources: DataFrame) -> tuple[DataFrame, int, int]:
    """The distinct values of a table's one column, as ``name`` with a ``number`` from 0 and a ``part``; their count, and the number of parts.

    A part is a run of numbers, short enough that a value for each of its members and each source fits in a task.
    """
    rows = sources.distinct()
    numbers = sources.sparkSession.createDataFrame(
        rows.rdd.map(lambda r: r[0]).zipWithIndex(), StructType([StructField("name", rows.schema[0].dataType), StructField("number", LongType())]))
    numbers = written(numbers, "sources")
    count = numbers.count()
    width = max(16, min(512, CELLS // max(count, 1)))
    members = F.floor(F.col("number") / width).cast("int")
    return written(numbers.withColumn("part", members), "sources"), count, 1 + count // width


def through_sources(ways: DataFrame, known: DataFrame, count: int, parts: int, least: bool = False) -> DataFrame:
    """What each node has of every end through its sources: the sum of way times known value, or the least of way plus known value.

    ``ways`` has ``node`` and arrays of ``ends`` (numbers of its sources) and ``values``. ``known`` has
    the same for each source and ``part`` of the ends, as has the result. So what is a row for each node
    and end of a dense network is never shuffled: a task takes some nodes and one part, and adds up arrays.
    ``count`` is the number of different nodes.
    """
    blocks = 1 + count // NODES
    kind = ways.schema["node"].dataType.simpleString()
    cells, none = CELLS, np.inf if least else 0.0

    def flat(table: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
        table = table.combine_chunks()
        nodes = pa.concat_arrays(table["node"].chunks).dictionary_encode()
        lengths = pc.list_value_length(table["ends"]).to_numpy()
        return (nodes.dictionary, np.repeat(nodes.indices.to_numpy(), lengths), pc.list_flatten(table["ends"]).to_numpy(),
                pc.list_flatten(table["values"]).to_numpy())

    def meet(key: tuple, ways: pa.Table, known: pa.Table) -> pa.Table:
        if not ways.num_rows or not known.num_rows:
            return pa.table({"node": [], "part": [], "ends": [], "values": []}, schema=pa.schema(
                [ways.schema.field("node"), ("part", pa.int32()), ("ends", pa.list_(pa.int64())), ("values", pa.list_(pa.float64()))]))
        nodes, node, source, way = flat(ways)
        names, row, end, value = flat(known)
        ends, end = np.unique(end, return_inverse=True)
        table = np.full((len(names), len(ends)), none)
        table[row, end] = value
        names = names.to_numpy()
        order = np.argsort(names)
        place = np.minimum(np.searchsorted(names, source, sorter=order), len(names) - 1)
        place = order[place]
        met = np.flatnonzero(names[place] == source)
        met = met[np.argsort(node[met], kind="stable")]
        node, place, way = node[met], place[met], way[met]
        own, starts = np.unique(node, return_index=True)
        bounds, total = np.append(starts, len(node)), np.empty((len(own), len(ends)))
        at = 0
        while at < len(own):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + cells // len(ends), side="right")) - 1)
            rows, steps = slice(bounds[at], bounds[to]), starts[at:to] - bounds[at]
            reached, by = table[place[rows]], way[rows, None]
            total[at:to] = np.minimum.reduceat(reached + by, steps) if least else np.add.reduceat(reached * by, steps)
            at = to
        found = np.isfinite(total) if least else total > 0
        offsets = pa.array(np.append(0, found.sum(axis=1).cumsum()), pa.int32())
        return pa.table({"node": nodes.take(pa.array(own)), "part": pa.array(np.full(len(own), key[1].as_py()), pa.int32()),
                         "ends": pa.ListArray.from_arrays(offsets, pa.array(ends[np.nonzero(found)[1]])),
                         "values": pa.ListArray.from_arrays(offsets, pa.array(total[found]))})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = ways.select(F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"), "node", "ends", "values")
    right = known.select(every(blocks).alias("block"), *[F.col(c).alias(c) for c in ("part", "node", "ends", "values")])
    return (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
            .applyInArrow(meet, f"node {kind}, part int, ends array<long>, values array<double>"))


def by_name(found: DataFrame, sources: DataFrame) -> DataFrame:
    """One row for each ``node`` and ``end`` of a result of ``through_sources``, with the end's name and ``value``."""
    members = F.array_sort(F.collect_list(F.struct("number", "name")))
    labels = sources.groupBy("part").agg(members.alias("members"), F.min("number").alias("first"))
    place = lambda x: (x - F.col("first")).cast("int")
    named = F.transform("ends", lambda x, i: F.struct(F.col("members")[place(x)]["name"].alias("end"), F.col("values")[i].alias("value")))
    return found.join(labels, "part").select("node", F.inline(named))


def itself(sources: DataFrame, value: float) -> DataFrame:
    """Each source with itself as its only end."""
    return sources.select(F.col("number").alias("node"), "part", F.array("number").alias("ends"), F.array(F.lit(value)).alias("values"))


def upstream_reach(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node from which a target can be reached along directed edges, with the fewest hops.

    ``targets`` has ``id``; ``edges`` has ``src`` and ``dst``. Breadth-first among the nodes that have an
    edge to another, one round per hop until no new pair is found; targets then take over what their
    sources reach. So the rounds don't grow with the targets, and the result's rows are made where they
    are returned. A target is never its own upstream. Returns (id, upstream, hops).
    """
    e = written(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct(), "edges")
    sources, count, parts = numbered_sources(e.select("src"))
    numbers = sources.select(F.col("name").alias("src"), "number")
    into = e.join(numbers, "src").groupBy("dst").agg(F.collect_list("number").alias("ends"))
    into = written(into.withColumn("values", F.transform("ends", lambda _: F.lit(1.0))), "edges")
    own = itself(sources, 0.0)
    steps = into.join(sources, F.col("dst") == F.col("name")).select(F.col("number").alias("node"), "ends", "values").unionByName(own.drop("part"))
    reach, pairs, before = own, count, None
    while pairs != before:
        reach, before = written(through_sources(steps, reach, count, parts, least=True), "reach"), pairs
        pairs = reach.agg(F.sum(F.size("ends"))).first()[0] or 0
    asked = targets.select(F.col("id").alias("dst")).distinct().join(into, "dst").withColumnRenamed("dst", "node")
    found = by_name(through_sources(asked, reach, into.count(), parts, least=True), sources)
    return found.filter("node != end").select(F.col("node").alias("id"), F.col("end").alias("upstream"), F.col("value").cast("int").alias("hops"))
