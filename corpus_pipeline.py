"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before kept, and the folder of tables, and
returns a DataFrame. ``run`` applies them in order and writes what each returns to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import jobs, language_id, line_dedup, near_dedup, packing, quality_rules
from fleetgauge.session import written

#: Share of a text's words that its language must account for.
LEAST_LANGUAGE = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, jobs.table(spark, sf_dir, "labels"))


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those of which no language accounts for half of the words."""
    told = language_id.with_language(docs, language_id.learn(docs))
    return told.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE)).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand earlier in the corpus, and documents of which nothing is left."""
    cut = line_dedup.remove_repeats(docs)
    left = cut.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences; each row holds the token ids of a piece and its place."""
    return packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), end_id=2, with_ids=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("language", keep_known_language),
    ("repeated passages", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    rows = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        rows = written(stage(spark, rows, sf_dir), name.replace(" ", "_"))
    return rows
