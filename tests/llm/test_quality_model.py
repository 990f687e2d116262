"""The factorisation machine: its sum against all pairs, held-out accuracy, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from fleetgauge.llm.quality_model import FACTORS, RANGES, WORD_PLACES, MEASURES, Machine, features, learn, margins, with_score


def test_linear_time_sum_equals_the_sum_over_all_pairs():
    generator = np.random.default_rng(3)
    places = generator.normal(size=(WORD_PLACES + RANGES * (len(MEASURES) + 1), 1 + FACTORS)).astype(np.float32)
    x = features(["One two two, three!", "", "a\nb\na"], [[19.0, None, 5.0]])
    sums, _ = margins(Machine(0.5, places), x)
    ends = [*x.starts[1:], len(x.places)]
    for found, a, b in zip(sums, x.starts, ends):
        own, value = places[x.places[a:b]].astype(float), x.values[a:b].astype(float)
        pairs = sum(value[i] * value[j] * own[i, 1:] @ own[j, 1:] for i in range(b - a) for j in range(i))
        assert abs(found - (0.5 + own[:, 0] @ value + pairs)) < 1e-3


def test_accuracy_on_texts_held_out(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "quality")
    held_out = F.col("doc_id") % 5 == 0
    machine = learn(documents, labels.filter(~held_out))
    rows = with_score(documents.filter(held_out).select("doc_id", "text", "n_chars"), machine).join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 50 and np.mean([s >= 0.3 for s in good]) > 0.98 and np.mean([s < 0.3 for s in bad]) > 0.9


def test_odd_rows_have_scores(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (2, "", 0, None), (3, "\x00  ", 3, "y"), (4, "word " * 50_000, 250_000, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, 1), (4, None), (9, 0), (None, 1)], "doc_id long, quality int")
    for machine in (learn(documents, labels), learn(documents, labels.limit(0)), learn(documents, labels.filter("quality IS NULL"))):
        found = with_score(documents, machine)
        assert found.columns == ["doc_id", "score"]
        assert [r.doc_id for r in found.collect() if 0 <= r.score <= 1] == [1, 1, 2, 3, 4]
    assert with_score(documents.limit(0), machine).collect() == []
