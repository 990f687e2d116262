"""The trie of conversation beginnings: which conversations share their first turns, and what sharing saves.

Turns are hashed together with their position, so the beginning of a conversation up to any turn has
the exclusive or of its turns' hashes (two of 64 bits) as its digest. Conversations are cut into blocks
of a fixed number of turns. They are first grouped block by block: those that agree up to a block's
start and in the block itself are one row from then on. Where all conversations that reach a block
have the same turns in it, its turns are nodes as they are; only where they diverge inside the block
are its turns grouped one by one.

No subtree is walked. The nodes whose smallest member is a certain conversation form one path down to
its end. So what a subtree holds in distinct nodes is a sum over its members, of what each one's path
holds, and comes from the same grouping by blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.sequence import sequence_scan
from fleetgauge.session import written

#: Turns that are grouped together at first.
BLOCK = 4
#: Blocks of a conversation that one window adds up; what comes before them is added to each.
SPAN = 4096
#: Ids of conversations that end at a node are joined in portions of this range of ids.
ID_BITS = 14
WORD = r"[^\x20\x09-\x0D]+"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``i`` (from 0, in order of turn), hashes ``a`` and ``b`` of role and text, and ``words`` of the text."""
    clean = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Only turns that share their number need their texts to be put in order.
    shared = (clean.groupBy("conv_id", "turn").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select(F.col("conv_id").alias("own"), F.col("turn").alias("own_turn"), "n"))
    tied = F.col("n").isNotNull()
    rows = (clean.join(shared, (F.col("conv_id") == F.col("own")) & F.col("turn").eqNullSafe(F.col("own_turn")), "left")
            .select("conv_id", "turn", F.when(tied, F.col("role")).alias("role"), F.when(tied, F.col("text")).alias("text"),
                    F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit("second"), "role", "text").alias("b"),
                    F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), F.lit(1).alias("one")))
    return (sequence_scan(rows, ["conv_id"], ["turn", "role", "text"], sum_cols=["one"])
            .select("conv_id", (F.col("running_one") - 1).alias("i"), "a", "b", "words"))


def rebuilt(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Replace the first turns of conversations by those of another.

    ``turns`` is a written table from ``ordered_turns``. ``conversations`` has ``conv_id``, ``base`` and
    ``head``: the first ``head`` turns (3 at most) come from ``base``, as many as it has, and the
    conversation's own turns after its first ``head`` follow.
    """
    heads = turns.filter("i < 3").groupBy(F.col("conv_id").alias("base")).agg(
        F.sort_array(F.collect_list(F.struct("i", "a", "b", "words"))).alias("first"))
    known = written(conversations.join(heads, "base", "left").withColumn("first", F.coalesce(
        F.slice("first", F.lit(1), F.col("head").cast("int")), F.expr("array()"))), "rebuilt_conversations")
    own = (turns.join(known.select("conv_id", "head", F.size("first").alias("taken")), "conv_id").filter("i >= head")
           .select("conv_id", (F.col("i") - F.col("head") + F.col("taken")).alias("i"), "a", "b", "words"))
    return known.select("conv_id", F.inline("first")).unionByName(own)


def blocks_of(turns: DataFrame) -> DataFrame:
    """One row for each conversation and block, with its turns and, as ``before``, the digest and words of all turns before it.

    ``total`` holds the digest, words and number of all turns of the conversation.
    """
    tagged = turns.select("conv_id", "i", F.xxhash64("i", "a", "b").alias("x"), F.xxhash64("i", "b", "a").alias("y"), "words")
    own = [F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("words").alias("words")]
    block = F.expr(f"i div {BLOCK}").alias("block")
    blocks = tagged.groupBy("conv_id", block).agg(
        *own, F.sort_array(F.collect_list(F.struct("i", "x", "y", "words"))).alias("turns")).withColumn("span", F.expr(f"block div {SPAN}"))
    blocks = written(blocks, "conversation_blocks")
    spans = blocks.groupBy("conv_id", "span").agg(*own, F.sum(F.size("turns")).alias("turns"))

    def state(window: Window, *more: str) -> Column:
        sums = [F.coalesce(f(c).over(window), F.lit(0)).alias(c)
                for f, c in ((F.bit_xor, "x"), (F.bit_xor, "y"), (F.sum, "words"), *[(F.sum, c) for c in more])]
        return F.struct(*sums)

    every = Window.partitionBy("conv_id")
    earlier = lambda w, c: w.orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("conv_id", "span", state(earlier(every, "span")).alias("offset"), state(every, "turns").alias("total"))
    inside = blocks.withColumn("inner", state(earlier(Window.partitionBy("conv_id", "span"), "block")))
    before = F.struct(F.col("offset.x").bitwiseXOR(F.col("inner.x")).alias("x"), F.col("offset.y").bitwiseXOR(F.col("inner.y")).alias("y"),
                      (F.col("offset.words") + F.col("inner.words")).alias("words"))
    return inside.join(spans, ["conv_id", "span"]).select("conv_id", "block", "x", "y", "turns", before.alias("before"), "total")


def by_beginning(blocks: DataFrame, **sums: Column) -> DataFrame:
    """One row for each distinct beginning of one turn or more: ``x``, ``y`` (its digest), ``depth`` and the sums over its conversations.

    Also returns its ``parent`` digest, the ``words`` of its last turn, ``words_before`` it and, as
    ``conv_id``, its smallest conversation.
    """
    totals = [F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums]]
    classes = written(blocks.select("conv_id", "block", "before", "x", "y", "turns", *[c.alias(n) for n, c in sums.items()])
                      .groupBy("block", "before", "x", "y", F.size("turns").alias("length"))
                      .agg(*totals, F.any_value("turns").alias("turns")), "block_classes")
    place = ["block", "before"]
    siblings = written(classes.groupBy(*place).agg(F.min(F.struct("x", "y", "length")).alias("least"), F.max(F.struct("x", "y", "length")).alias("most"))
                       .select(*place, (F.col("least") != F.col("most")).alias("diverge")), "block_siblings")

    def step(turn: Column, k: Column) -> Column:
        upto = lambda n, f, start, add: F.aggregate(F.slice("turns", F.lit(1), n), start, lambda s, t: add(s, t[f]))
        digest = lambda n: F.struct(*[upto(n, f, F.col("before")[f], lambda s, v: s.bitwiseXOR(v)).alias(f) for f in ("x", "y")])
        return F.struct((turn["i"] + 1).alias("depth"), digest(k + 1).alias("digest"), digest(k).alias("parent"), turn["words"].alias("words"),
                        upto(k, "words", F.col("before.words"), lambda s, v: s + v).alias("words_before"))

    nodes = ["depth", "digest", "parent", "words", "words_before"]
    steps = (classes.join(siblings, place)
             .select("diverge", "conv_id", *sums, F.inline(F.transform("turns", step))))
    alone = steps.filter("NOT diverge").select(*nodes, "conv_id", *sums)
    split = steps.filter("diverge").groupBy(*nodes).agg(*totals)
    return alone.unionByName(split).select("digest.*", *[c for c in nodes if c != "digest"], "conv_id", *sums)


def ends(conversations: DataFrame) -> DataFrame:
    """``ends_sha256`` for each digest ``x``, ``y``: the hash of the ids of the conversations that end there, ascending, joined by commas.

    Ids are joined in portions of a bounded range first; one row for each portion then passes through the hash.
    """
    portions = (conversations.groupBy("x", "y", F.shiftright("conv_id", ID_BITS).alias("portion"))
                .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        batch_of = lambda rows: pa.RecordBatch.from_pylist(rows, pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())]))
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append({"x": node[0], "y": node[1], "ends_sha256": state.hexdigest()})
                node, state = (x, y), hashlib.sha256(ids.encode())
            yield batch_of(done)
        if node:
            yield batch_of([{"x": node[0], "y": node[1], "ends_sha256": state.hexdigest()}])

    return (portions.repartition("x", "y").sortWithinPartitions("x", "y", "portion")
            .mapInArrow(digest, "x long, y long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` says how each is put
    together (see ``rebuilt``; a ``head`` of 0 leaves it as it is). A beginning's members are the
    conversations that start with it. Returns ``conv_id`` (the smallest member), ``depth`` (turns),
    ``parent_conv_id`` (that of the beginning with one turn less), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless beginnings below, or itself), ``saved_tokens`` (for all beginnings from this
    one down, the words of the last turn for each member but one) and ``ends_sha256`` (see ``ends``; the
    hash of the empty text where none ends).

    A null role or text counts as empty. Turns go by number, null first; turns of one number by role
    and text, and repeated rows are turns of their own. Rows without ``conv_id`` are left out, as are
    other columns. Without conversations the result is empty.
    """
    ordered = written(ordered_turns(turns), "ordered_turns")
    blocks = written(blocks_of(rebuilt(ordered, conversations)), "blocks")
    whole = blocks.filter("block = 0").select(F.col("conv_id").alias("own"), "total")
    finished = written(conversations.select("conv_id").join(whole, F.col("conv_id") == F.col("own"), "left").select(
        "conv_id", *[F.coalesce(f"total.{c}", F.lit(0)).alias(c) for c in ("x", "y", "words")]), "finished")
    nothing = F.lit(0).cast("long")
    nodes = by_beginning(blocks, n_convs=F.lit(1), all_words=F.col("total.words"))
    root = (finished.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("words").alias("all_words"))
            .filter("n_convs > 0").select(*[nothing.alias(c) for c in ("x", "y", "depth", "words", "words_before")],
                                          F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), "conv_id", "n_convs", "all_words"))
    nodes = written(nodes.unionByName(root), "nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy("parent.x", "parent.y").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, ["x", "y"], "left").fillna(0, ["n_children"]), "counted_nodes")
    # The path of nodes that each conversation is the smallest member of.
    paths = written(nodes.groupBy("conv_id").agg(
        F.sum("words").alias("path_words"), F.min("words_before").alias("words_above"), F.count_if(F.col("n_children") == 0).alias("leaves")), "paths")
    below = by_beginning(blocks.join(paths, "conv_id"), path_words=F.col("path_words"), leaves=F.col("leaves")).select("x", "y", "path_words", "leaves")
    all_paths = paths.agg(F.sum("path_words").alias("path_words"), F.sum("leaves").alias("leaves")).filter("leaves > 0")
    below = written(below.unionByName(all_paths.select(nothing.alias("x"), nothing.alias("y"), "path_words", "leaves")), "below")
    parents = nodes.select(F.struct("x", "y").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    distinct_words = F.col("path_words") - F.col("words_before") + F.col("words_above")
    return (nodes.join(below, ["x", "y"]).join(paths.select("conv_id", "words_above"), "conv_id")
            .join(written(ends(finished), "ends"), ["x", "y"], "left").join(parents, F.col("parent") == F.col("above"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    (F.col("all_words") - F.col("n_convs") * F.col("words_before") - distinct_words).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
