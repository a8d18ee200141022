"""From raw documents to a training mix.

Each stage takes the session, the documents that the stage before it kept and the data
folder, and returns documents again; its result is stored before the next one reads it.
The last stage adds how often each document enters the mix.

Documents are told apart by ``doc_id``: rows that repeat one count as one document, and a
document without one is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.llm import decontamination, mixing, quality, simhash, substrings
from obsmart.session import new_run_dir
from obsmart.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the texts of ``texts``, joined by ``doc_id``."""
    rest = docs.select(*(c for c in COLUMNS if c not in ("text", "n_chars")))
    return rest.join(texts.select("doc_id", "text"), "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    kept = quality.score_quality(docs).where("keep").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS).dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that an earlier document has, too."""
    return _with_text(docs, substrings.remove_repeated_passages(docs))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what the documents share with the benchmark."""
    return _with_text(docs, decontamination.remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share; ``copies`` says how often one is taken."""
    mixed = mixing.mix_sources(docs.select(*COLUMNS, mixing.count_words().alias("size")))
    return mixed.where("copies > 0").select(*COLUMNS, "copies")


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_text),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder and return the mix."""
    docs, root = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
