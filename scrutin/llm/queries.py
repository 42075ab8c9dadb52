"""Queries that apply the text operators to the tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm import bpe, codebooks, decontaminate, filter_audit, language_model, minhash, packing, perplexity, pii, rule_ensemble, simhash, toxicity, warc
from scrutin.llm.common import fold, written


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its near-duplicate class (3-word shingles, 2 bits)."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def tokenizer(file: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's words inside 10-word passages of benchmark items, and which items those are."""
    found = decontaminate.find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's pieces and their places in sequences of 4,096 tokens."""
    return packing.pack(table(spark, sf_dir, "documents"), tokenizer("word_bpe_49k.json"), capacity=4096, keep=["doc_id"])


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds 1,024 tokens."""
    counted = bpe.count_tokens(table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many addresses, card and phone numbers each document holds, and where."""
    found = pii.find_personal_data(table(spark, sf_dir, "documents"), keep=["doc_id"])
    place = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.transform(F.filter("spans", lambda s: s.kind.isin(*pii.BASE_KINDS)), place)
    return found.select(
        "doc_id",
        *map(count, pii.BASE_KINDS),
        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("spans", place)).alias("spans"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's repetition counts and whether the quality rules keep it."""
    return perplexity.judge(table(spark, sf_dir, "documents"), ["doc_id"])


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality by a rule ensemble that learns from two thirds of the labels."""
    labels = table(spark, sf_dir, "labels")
    return rule_ensemble.score_quality(table(spark, sf_dir, "documents"), labels, "quality", fold("doc_id", 3) == 1)


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as its WARC record reads after a round trip through compressed archives."""
    read = warc.archive_pages(table(spark, sf_dir, "pages"))
    return read.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity by class-conditional models that learn from four fifths of the labels."""
    docs, held_out = table(spark, sf_dir, "documents"), fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"), ~held_out)
    scored = model.score(docs, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's log10 probability under a model of four fifths of the documents."""
    docs, held_out = table(spark, sf_dir, "documents"), fold("doc_id", 5) == 1
    model = language_model.fit_language_model(docs.where(~held_out))
    scored = model.score(docs, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of 2-word shingles and the smallest doc_id among those linked by a similarity of 0.8 or more."""
    found = minhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=2, percent=80)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector as eight 4-bit codes of fitted codebooks, with its error and that of all vectors with its label."""
    vectors = table(spark, sf_dir, "embeddings")
    found = codebooks.fit_codebooks(vectors)
    coded = written(found.encode(vectors, "embedding", ["vec_id", "label"]), "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256")
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove per source, in each of their 120 orders and at each step."""
    return filter_audit.audit_filters(filter_audit.count_failures(spark, f"{sf_dir}/documents.parquet", table(spark, sf_dir, "labels")))
