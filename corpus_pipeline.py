"""A training corpus from raw documents: score, deduplicate, decontaminate, tokenise.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.llm import byte_pairs
from barframe.llm.decontaminate import find_benchmark_items
from barframe.llm.jobs import bad_labels, table, vocabulary
from barframe.llm.line_dedup import drop_repeated_passages
from barframe.llm.near_duplicates import near_duplicates
from barframe.llm.quality_model import fit_quality_model, score_quality
from barframe.session import run_folder
from barframe.sources.store import stage


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = fit_quality_model(docs, bad_labels(table(spark, base, "labels")))
    return score_quality(docs, model).where("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; ``n_chars`` follows the text."""
    cut = drop_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id. Rows that repeat an id stay together."""
    groups = near_duplicates(docs)
    gone = groups.where("n_shingles > 0 and id != component_id").select(F.col("id").alias("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = find_benchmark_items(docs, table(spark, base, "benchmark"))
    return found.where(F.size("hits") == 0).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, with its other columns."""
    return byte_pairs.encode(docs, vocabulary(spark)).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result, which the next one reads."""
    docs = table(spark, base, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, base), run_folder(spark, "corpus"))
    return docs
