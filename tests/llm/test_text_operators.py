"""Corpus operators on small made-up rows, against brute force, exact round trips and the tokenizer libraries."""

import os
import random

import pytest

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm import bpe, line_dedup, near_dedup, packing, quality_rules, sharding, token_counts
from fleetgauge.llm.shingles import shingle_set, words_of
from fleetgauge.llm.vocabulary import SPLIT_PATTERN, load_ranks

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["", " ", "a", "  a  b \n\n c ", "it's 12 o'clock", "x<|endoftext|>y <|endoftext|>", "é½ü 漢字  x", "\x1c a\x1fb",
       "a" * 3000, "word " * 3000, None, "same text", "same text"]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty, very long and repeated texts, a null id, and columns named like the operators' own."""
    rows = [(i if i != 4 else None, t, "en", -1, True, "z") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length int, kept boolean, code string")


@pytest.fixture(scope="module")
def texts():
    generator = random.Random(5)
    return [t or "" for t in ODD] + ["".join(generator.choice("ab  \n\t's1é漢.,_the ") for _ in range(generator.randint(0, 60)))
                                     for _ in range(500)]


def test_encoding_equals_the_library_and_decodes_back(texts):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(RANKS), special_tokens={})
    own = bpe.load(RANKS)
    for text, ids in zip(texts, own.encode(texts)):
        assert ids == library.encode_ordinary(text)
        assert own.decode(ids).decode() == text


def test_every_token_has_a_slot_of_its_own():
    ranks = load_ranks(RANKS)
    table = bpe.TokenTable(ranks)
    assert all(table.rank(token) == rank for token, rank in ranks.items())
    assert table.rank(b"no such token here") == -1 and None not in table.tokens


def test_counts_equal_the_library(texts):
    library = Tokenizer.from_file(JSON)
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.load(JSON).count(texts) == expected
    assert [len(packing.token_ids(t, JSON)) for t in texts] == expected


def test_token_ids_equal_the_library(texts):
    library = Tokenizer.from_file(JSON)
    for text in [*texts, " " * 2_000_000 + "a", "b" + "\n" * 1_200_000]:
        assert packing.token_ids(text, JSON).tolist() == library.encode(text, add_special_tokens=False).ids


def test_plan_places_every_piece_once_without_overlap():
    generator = random.Random(3)
    for _ in range(200):
        capacity = generator.choice([10, 30, 100])
        counts = {generator.randint(1, capacity - 1): generator.randint(1, 9) for _ in range(generator.randint(0, 40))}
        places, filled = {}, {}
        for run in packing.plan(counts, capacity):
            for i in range(run.first, run.last + 1):
                places.setdefault(run.length, []).append(i)
                sequence, turn = divmod(i - run.first, run.each)
                filled.setdefault(run.sequence + sequence, []).append((run.offset + turn * run.length, run.length))
        assert {n: sorted(p) for n, p in places.items()} == {n: list(range(c)) for n, c in counts.items()}
        for pieces in filled.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


def test_packing_odd_rows(odd):
    rows = packing.pack_documents(odd, JSON, end_id=2, capacity=100, with_ids=True).collect()
    library = Tokenizer.from_file(JSON)
    expected = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in ODD)
    assert sum(r["length"] for r in rows) == expected and all(len(r["ids"]) == r["length"] for r in rows)
    assert packing.pack_documents(odd.limit(0), JSON, end_id=2).count() == 0


def test_smallest_partition_equals_brute_force():
    def best(sizes, shards):
        if shards == 1 or not sizes:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))

    generator = random.Random(1)
    for _ in range(60):
        sizes = [generator.randint(1, 20) for _ in range(generator.randint(1, 8))]
        shards = generator.randint(1, 4)
        cuts = sharding.smallest_partition(sizes, shards)
        totals = [sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)])]
        assert len(cuts) <= shards and max(totals) == best(sizes, shards)


def test_shards_of_odd_rows(odd):
    rows = sharding.shard_documents(odd, shards=3).collect()
    assert len(rows) == len(ODD) and len({r["shard"] for r in rows if r["doc_id"] in (11, 12)}) == 1
    for shard in range(3):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert sharding.shard_documents(odd.limit(0)).count() == 0


def test_repeated_lines_go_from_later_texts(spark):
    docs = spark.createDataFrame([
        (2, "own\na a\nb b\n\nc c\nd d\nend", 7), (1, "start\na a\nb b\nc c\nd d", 7), (3, "a a\nb b", 7), (4, None, 7), (5, "", 7),
        (6, "p\nq\nr\np\nq\nr", 7), (None, "n", 7)], "doc_id long, text string, lines_removed int")
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeats(docs).collect()}
    assert found == {1: ("start\na a\nb b\nc c\nd d", 0), 2: ("own\nend", 5), 3: ("a a\nb b", 0), 4: (None, 0), 5: ("", 0),
                     6: ("p\nq\nr", 3), None: ("n", 0)}


def test_repeated_sentences_go_from_within_paragraphs(spark):
    passage = "The pump was off. Was it dry? It was!"
    docs = spark.createDataFrame([
        (1, f"First  one. {passage} More  text. "), (2, f"Own start.\nAn opening. {passage}\nOwn end.  Last. "),
        (3, f"{passage} Other words."), (4, "By J. R. R. Moss."), (5, "For J. R. R. Hill.")], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeats(docs).collect()}
    assert found == {1: (f"First  one. {passage} More  text. ", 0), 2: ("Own start.\nAn opening.\nOwn end.  Last. ", 3),
                     3: ("Other words.", 3), 4: ("By J. R. R. Moss.", 0), 5: ("For J. R. R. Hill.", 0)}


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    generator = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    base = [[generator.choice(words) for _ in range(60)] for _ in range(6)]
    rows = [(i, " ".join(w if generator.random() > 0.02 else "new" for w in generator.choice(base))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "A b"), (93, "a  B"), (94, "a b c d e f"), (94, "a b c d e f")]
    sets = [set(shingle_set(words_of(t or "")).tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(rows[i][0] for i, h in enumerate(group) if h == g) for g in group}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs).collect())
    assert found == sorted((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group))
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(group))
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_quality_measures_and_bounds(spark, odd):
    repeated = " ".join(f"w{i}" for i in range(9))
    docs = spark.createDataFrame([(1, "en", repeated + " x " + repeated), (2, "en", "a # b\n\na # b\n"), (3, None, None)],
                                 "doc_id long, lang string, text string")
    rows = {r["doc_id"]: [r[c] for c in quality_rules.COUNTS] for r in quality_rules.with_measures(docs).collect()}
    assert rows == {1: [19, 37, 0, 0, 18], 2: [6, 6, 2, 1, 0], 3: [0, 0, 0, 0, 0]}
    chance = spark.range(1).select(quality_rules.chance_of_at_most(F.lit(2), F.lit(10), 0.1)).first()[0]
    assert chance == pytest.approx(0.9**10 + 10 * 0.1 * 0.9**9 + 45 * 0.01 * 0.9**8)
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, quality int")
    assert quality_rules.keep_good(odd, labels).columns == odd.columns
