"""The text operators as jobs over stored tables: each takes ``(spark, base_dir)``."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.llm import byte_pairs
from barframe.llm.collocations import mine_collocations
from barframe.llm.decontaminate import covered_words, find_benchmark_items
from barframe.llm.html_text import extract_main_text
from barframe.llm.line_dedup import drop_repeated_passages
from barframe.llm.near_duplicates import near_duplicates
from barframe.llm.pii import replace_personal_data
from barframe.llm.quality_model import fit_quality_model, score_quality
from barframe.llm.quality_rules import apply_quality_rules
from barframe.llm.secret_scan import find_secrets
from barframe.llm.toxicity import fit_toxicity, score_toxicity
from barframe.llm.url_trust import judge_urls
from barframe.llm.vector_codes import encode_vectors, fit_codebooks
from barframe.operators.joins import bounded_broadcast
from barframe.session import run_folder
from barframe.sources.store import stage

# Verdicts on hosts and the start of their paths.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k byte-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return byte_pairs.read_ranks(spark, f"file://{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document."""
    ranks = vocabulary(spark)
    tokens = byte_pairs.encode(table(spark, base, "documents").select("doc_id", "text"), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """Words and benchmark items that each document shares in passages of ten words."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, table(spark, base, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda hit: hit["item"])))
    found = found.select("doc_id", "n_words", covered_words(F.col("hits")).alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_passages(table(spark, base, "documents").select("doc_id", "text"))


def replaced_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and the spans replaced.

    ``$SURROGATE_KEY`` is the secret that decides them; without it, every run draws its own.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return replace_personal_data(table(spark, base, "documents").select("doc_id", "text"), key)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(table(spark, base, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def bad_labels(labels: DataFrame) -> DataFrame:
    """Documents labelled as of low quality or toxic are bad."""
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    return labels.select("doc_id", bad.cast("int").alias("bad"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is bad, and whether it is kept."""
    docs = table(spark, base, "documents")
    model = fit_quality_model(docs, bad_labels(table(spark, base, "labels")))
    return score_quality(docs, model).select("doc_id", "bad_score", "kept")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    judged = judge_urls(table(spark, base, "pages").select("page_id", "url", "html"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-duplicates of every document, named by its smallest id."""
    return near_duplicates(table(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def quality_rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    return apply_quality_rules(table(spark, base, "documents").select("doc_id", "text", "lang")).drop("lang")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Number and places of secrets in every document."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = find_secrets(docs, vocabulary(spark), byte_pairs.SPLIT_PATTERN)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base_spans = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(base_spans).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code and error of every vector, its label's total error, and a digest of the codebooks."""
    vectors = table(spark, base, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    codes = stage(encode_vectors(vectors, books), run_folder(spark, "vector-codes"))
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = [] if books is None else books.ravel().tolist()
    return codes.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, table(spark, base, "labels").where(~held_out).select("doc_id", "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return mine_collocations(table(spark, base, "documents").select("text", "lang"))
