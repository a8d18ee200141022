"""The operators applied to whole tables of a data folder, with production parameters.

Each job takes the session and a folder with ``<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.llm import (
    class_model,
    decontamination,
    filter_audit,
    mixing,
    neighbours,
    quality,
    ranked_search,
    secret_scan,
    simhash,
    substrings,
    toxicity,
    warc,
)
from obsmart.session import new_run_dir
from obsmart.sources.tables import read_table


def _fold(parts: int) -> Column:
    """The part of ``parts`` that a document falls into, by a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(parts))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, equal payloads of 1000 bytes and more stored once."""
    path = f"{new_run_dir(spark, 'warc')}/pages"
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.read_warc(spark, path, warc.page_facts).drop("file", "start")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a network trained on labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, labels.where(_fold(5) != 0))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words lie in 20 consecutive ones that start earlier in the corpus, and a digest of the rest."""
    found = substrings.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken when sources weigh 1, 2, 3 in turn and repeat three times at most."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.count_words().alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source", "source_size", "target", "copies", "taken")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words and items of the benchmark found in it."""
    return decontamination.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document a quality score learnt from heuristics, and whether to keep it."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document by a class-based model trained on six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = class_model.train(docs.where(_fold(7) != 2))
    scored = class_model.score(docs, model, counts)
    return scored.select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each item of the benchmark, in the order of their scores."""
    return ranked_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source what each of five filters removes at every step of all orders they can be applied in."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the secrets in it: keys, hexadecimal numbers and values of credentials."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))
