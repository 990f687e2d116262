"""Language tags by held-out accuracy, neighbours by recall, archives by an exact round trip."""

from pathlib import Path

import numpy as np
import pytest

from fleetgauge.llm import jobs, language_id, neighbours, warc
from fleetgauge.session import run_dir


def test_held_out_languages(spark, data_dir):
    rows = jobs.languages_job(spark, f"{data_dir}/sf0.01").filter("held_out").select("doc_id", "lang_pred")
    known = jobs.table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "lang")
    joined = rows.join(known, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in joined) > 0.97 * len(joined)


def test_forward_backward_equals_enumeration():
    generator = np.random.default_rng(0)
    scores, moves = generator.normal(size=(4, 2)), generator.normal(size=(2, 2))
    both, moved = language_id.chances(scores, np.array([4]), moves)
    total, expected, pairs = 0.0, np.zeros((4, 2)), np.zeros((2, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, k in enumerate(path):
            expected[t, k] += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    assert np.allclose(both, expected / total) and np.allclose(moved, pairs / total)


def test_features_of_a_word_do_not_depend_on_its_neighbours():
    words, lexicon = ["a", "und", "straße", "日本", "x" * 500], {"und": 1}
    found, owner = language_id.features(words, lexicon)
    for i, word in enumerate(words):
        alone, _ = language_id.features([word], lexicon)
        assert sorted(found[owner == i]) == sorted(alone)
    assert [int((owner == i).sum()) for i in range(4)] == [2, 6 + 2 + 1 + 2, 6 + 5 + 4, 4 + 1]


def test_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, "12 . 3"), (2, None), (3, "½ ② ²")], "doc_id long, text string")
    model = language_id.train([("en", ["the", "and"] * 10), ("de", ["und", "der"] * 10)])
    assert {(r["lang_pred"], r["score"]) for r in language_id.with_language(docs, model).collect()} == {("und", 0.0)}
    assert language_id.with_language(docs, language_id.train([])).count() == 3


def test_neighbours_of_odd_and_random_vectors(spark):
    generator = np.random.default_rng(1)
    points = generator.normal(size=(1500, 16)).astype(np.float32)
    points[700:900] = points[700]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(((points.astype(np.float64) - points[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len(set(found[q]) & set(np.argsort(far, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 75 and 2000 not in found and found[700] == [701, 702, 703, 704, 705]


@pytest.mark.parametrize("mean, spread", [(0, 1), (100, 0.01), (0, 1e20)])
def test_recall_across_shards_wherever_vectors_lie(spark, monkeypatch, mean, spread):
    monkeypatch.setattr(neighbours, "SHARD", 600)
    points = np.random.default_rng(2).normal(mean, spread, size=(2000, 24)).astype(np.float32)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0")).collect()}
    far = np.linalg.norm(points[::50, None].astype(np.float64) - points, axis=2)
    near = {(50 * q, int(i)) for q, row in enumerate(far) for i in np.argsort(row)[1:11]}
    assert len(found) == 400 and len(found & near) >= 0.9 * 400


def test_queries_are_not_copied_for_each_shard(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 50)
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 301)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=1)
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in found.collect()) == [(100, 99, 1.0), (200, 199, 1.0), (300, 299, 1.0)]


def test_archives_give_the_pages_back(spark):
    pages = [(1, "http://a.example/x y\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "u", ""),
             (5, "u", "long " * 50_000), (None, "u", "alone"), (7, "u", "seven"), (7, "u", "seven")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_dir(spark, "archives")
    manifest = warc.write_archives(table, folder, file_bytes=200)
    again = warc.write_archives(table, run_dir(spark, "archives"), file_bytes=200)
    assert sorted(map(tuple, manifest.collect())) == sorted(map(tuple, again.collect()))
    rows = warc.read_archives(spark, folder).collect()
    found = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["html"]) for r in rows)
    assert found == [(0, "response", None, "alone"), (1, "revisit", 2, None), (2, "response", None, "<p>é</p>"), (3, "revisit", 4, None),
                     (4, "response", None, ""), (5, "response", None, "long " * 50_000), (7, "response", None, "seven"),
                     (7, "response", None, "seven")]
    records = []
    for file in Path(folder.removeprefix("file:")).glob("*.warc.gz"):
        with file.open("rb") as stream:
            records += [headers for headers, _ in warc.read_records(stream) if headers["WARC-Type"] != "warcinfo"]
    pages_of = {r["WARC-Record-ID"]: r.get("Page-ID") for r in records if r["WARC-Type"] == "response"}
    assert {r["Page-ID"]: pages_of[r["WARC-Refers-To"]] for r in records if r["WARC-Type"] == "revisit"} == {"1": "2", "3": "4"}
    empty = run_dir(spark, "archives")
    warc.write_archives(table.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0
