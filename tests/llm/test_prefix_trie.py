"""The trie of conversation beginnings against one built turn by turn in memory."""

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from fleetgauge.llm import prefix_trie
from fleetgauge.llm.jobs import conversation_prefixes_job

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows):
    """Rows of the trie for conversations whose first turns come from the first of their twenty."""
    own = {}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own.setdefault(c, []).append((role or "", text or ""))
    members = {}
    full = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        full[c] = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        for d in range(len(full[c]) + 1):
            members.setdefault(full[c][:d], []).append(c)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n] for n in members}

    def below(n):
        return [n, *[x for m in children[n] for x in below(m)]]

    out = []
    for n, who in members.items():
        words = lambda x: len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) if x else 0
        ends = ",".join(str(c) for c in sorted(c for c in who if full[c] == n))
        out.append((min(who), len(n), min(members[n[:-1]]) if n else None, len(who), len(children[n]),
                    sum(not children[x] for x in below(n)), sum((len(members[x]) - 1) * words(x) for x in below(n)),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/conversations.parquet")
    return sorted(map(tuple, conversation_prefixes_job(spark, str(tmp_path)).collect()), key=repr)


def made_up(seed, conversations=130):
    """Made-up chats of few different turns, so that many begin alike; some are long, some copies of another."""
    rnd = random.Random(seed)
    rows = []
    for c in range(conversations):
        if c % 20 == 0 and rnd.random() < 0.3:
            continue
        chat = random.Random(c % 7 if rnd.random() < 0.3 else c + 1000)
        rows += [(c, t, chat.choice(["user", "assistant", None]), chat.choice(["yes", "no thank you", "", None]), "x")
                 for t in range(chat.choice([1, 2, 3, 5, 9, 14]))]
    return rows


def test_trie_equals_one_built_in_memory(spark, tmp_path):
    rows = made_up(5)
    rows += rows[:4] + [(3, None, "user", "b", ""), (3, None, "user", "a", ""), (10**12, 0, "user", "far", "")]
    assert found(spark, rows, tmp_path) == plain_trie(rows)


def test_long_conversations_are_added_up_in_spans(spark, tmp_path, monkeypatch, many_ranges):
    monkeypatch.setattr(prefix_trie, "SPAN", 2)
    monkeypatch.setattr(prefix_trie, "ID_BITS", 2)
    rows = made_up(6, 60) + [(c, t, "user", f"turn {t}", "") for c in (61, 62, 63) for t in range(60 + c % 3)]
    assert found(spark, rows, tmp_path) == plain_trie(rows)


def test_no_conversations(spark, tmp_path):
    assert found(spark, [], tmp_path) == []
