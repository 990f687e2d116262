"""The corpus queries: each applies one operator to the whole table it is made for.

A job takes a session and a folder of Parquet tables. Tokenizer files are read from the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import (bpe, centroids, language_id, line_dedup, near_dedup, neighbours, packing, prefix_trie, quality_model,
                            quality_rules, sharding, token_counts, warc)
from fleetgauge.session import run_dir, written


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of at most 1024 tokens, one row for each piece."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2)


def encoded_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's BPE token ids and of the bytes decoded from them."""
    return bpe.encode_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one training sequence."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards of near equal size that keep equal texts together."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def documents_without_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus."""
    return line_dedup.remove_repeats(table(spark, folder, "documents"))


def quality_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether the quality rules keep it."""
    measured = written(quality_rules.with_measures(table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text"), "quality")
    cutoffs = quality_rules.choose_cutoffs(quality_rules.labelled(measured, table(spark, folder, "labels")), "lang", "quality")
    return quality_rules.judge(measured, cutoffs, "lang").select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, and the one document of it to keep."""
    groups = near_dedup.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives in the shared folder and read back from them."""
    archive = run_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter of them, by their id, is held out from learning."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language_id.learn(documents.filter(~held_out))
    return language_id.with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster among eight, and how tight the clusters are."""
    return centroids.cluster(table(spark, folder, "embeddings"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good text; a fifth of them, by their id, is held out from learning."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    machine = quality_model.learn(documents, table(spark, folder, "labels").filter(~held_out))
    scored = quality_model.with_score(documents.select("doc_id", held_out.alias("held_out"), "text", "n_chars"), machine)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def conversation_prefixes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversation beginnings, where each group of twenty ids shares up to three first turns."""
    turns = table(spark, folder, "conversations")
    ids = turns.select("conv_id").filter("conv_id IS NOT NULL").distinct()
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    return prefix_trie.prefix_trie(turns, ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 20).alias("base"), shared.alias("head")))
