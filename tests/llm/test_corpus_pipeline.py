"""Each stage of the corpus pipeline on a few made-up documents."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars int, kept boolean"


def prose(seed: int, sentences: int = 6) -> str:
    """Made-up English-looking text whose sentences are its own."""
    generator = random.Random(seed)
    words = "the pump was checked before loading and every valve on that old truck held its pressure during our test".split()
    return " ".join(" ".join([*generator.choices(words, k=9), f"unit{seed}x{i}"]) + "." for i in range(sentences))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", len(t or ""), True) for i, t in texts.items()], COLUMNS)


def kept(rows) -> dict:
    assert rows.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return {r["doc_id"]: r["text"] for r in rows.collect()}


def test_short_and_repetitive_texts_go(spark, folder):
    texts = {1: prose(1), 2: "Too short.", 3: "over and over " * 30, 4: None, 5: ""}
    assert kept(corpus_pipeline.keep_good_text(spark, documents(spark, texts), folder)) == {1: texts[1]}


def test_texts_without_a_language_go(spark, folder):
    texts = {i: prose(i) for i in range(1, 9)} | {10: "12 34 -- 56", 11: None, 12: ""}
    found = kept(corpus_pipeline.keep_known_language(spark, documents(spark, texts), folder))
    assert found == {i: texts[i] for i in range(1, 9)}


def test_repeated_passages_go_and_lengths_follow(spark, folder):
    texts = {1: prose(1), 2: prose(2) + "\n" + prose(1), 3: prose(1), 4: None}
    rows = corpus_pipeline.remove_repeated_passages(spark, documents(spark, texts), folder)
    assert kept(rows) == {1: prose(1), 2: prose(2), 4: None}
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows.collect())


def test_one_near_duplicate_stays(spark, folder):
    texts = {3: prose(1, 20), 2: prose(1, 20) + " One more.", 5: prose(2, 20)}
    assert kept(corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, texts), folder)) == {2: texts[2], 5: texts[5]}


def test_all_stages_together(spark, folder):
    documents(spark, {1: prose(1), 2: prose(2) + "\n" + prose(1), 3: prose(1), 4: None, 5: "Too short."}).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == {1, 2} and all(len(r["ids"]) == r["length"] for r in rows)
