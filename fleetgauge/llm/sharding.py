"""Even shards of a corpus, by the smallest capacity that a contiguous partition of its groups needs.

Equal texts must share a shard. A text's hash names one of a fixed number of groups, so equal texts
share a group, and the sizes of the groups in order, a table of bounded length, decide everything:
a binary search finds the smallest capacity at which filling shards one after another takes no more
than the shards there are, and the groups are cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.common import ROW, number_within, text_or_empty
from fleetgauge.session import written

#: Bits of a text's hash that name its group. A shard can miss the mean by about one group.
GROUP_BITS = 16


def fill(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """The first group of each shard when each takes as many groups as fit, or None if the shards don't suffice."""
    before = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    cuts, at = [], 0
    while at < len(sizes):
        if len(cuts) == shards:
            return None
        cuts.append(at)
        end = int(np.searchsorted(before, before[at] + capacity, side="right")) - 1
        if end == at:
            return None
        at = end
    return cuts


def smallest_partition(sizes: list[int], shards: int) -> list[int]:
    """Cut groups, in their order, into at most ``shards`` runs whose largest total is as small as possible.

    Of the partitions that do, it takes one that gives each shard about its share of what is left.
    """
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if fill(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    before = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    cuts, at = [], 0
    while at < len(sizes):
        cuts.append(at)
        left = shards - len(cuts)
        share = (before[-1] - before[at]) / (left + 1)
        most = int(np.searchsorted(before, before[at] + low, side="right")) - 1
        at = min(most, max(at + 1, int(np.searchsorted(before, before[at] + share))))
        while at < most and fill(sizes[at:], low, left) is None:
            at += 1
    return cuts


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Put each row in a shard so that the shards' bytes are as even as whole groups of equal texts allow.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one; a null text has no bytes), ``text_crc32``,
    ``law`` (``bytes``), ``shard`` from 0, ``slot`` (gapless from 0 in each shard) and ``grown_shard``,
    null as this law promises nothing when shards are added. Rows that repeat a document keep a slot
    each. Other columns are left out. Small corpora can leave shards empty.

    At most 2 ** GROUP_BITS sums come to the driver, and at most ``shards`` numbers go into the plan.
    """
    text = text_or_empty()
    rows = written(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("group"),
        F.monotonically_increasing_id().alias(ROW)), "shard_sizes")
    groups = sorted(rows.groupBy("group").agg(F.sum("size").alias("size")).collect())
    cuts = smallest_partition([g["size"] for g in groups], shards)
    starts = [groups[at]["group"] for at in cuts[1:]]
    shard = sum(((F.col("group") >= start).cast("int") for start in starts), F.lit(0))
    return (number_within(rows.withColumn("shard", shard), ["shard"], "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
