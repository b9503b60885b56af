"""The operators applied to whole tables: each job takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux.llm import best_fit, binary_codes, block_search, language, mixing, packing, personal_data, severity, shingle_join, text_scoring, url_rules
from hortiflux.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CLOSING_ID = 0
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 4,096."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path(), END_ID)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that sources get their shares of all words."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "rate")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected toxicity grade and whether it is flagged."""
    docs = _table(spark, tables_dir, "documents")
    return severity.grade_severity(docs, severity.fit_severity(docs, _table(spark, tables_dir, "labels")))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under a model learned from six sevenths of them."""
    scored = text_scoring.score_texts(_table(spark, tables_dir, "documents"), _fold(7) != 2)
    return scored.withColumn("held_out", _fold(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest whole-number inner product, for every twentieth vector."""
    found = block_search.search_exact(_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found through binary codes, for every twentieth vector."""
    found = binary_codes.search_near(_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the sure spans, and all spans as kind:start:end."""
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_detector(docs))

    def text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"CAST(size(filter(sure_spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(text("sure_spans"), 256).alias("base_sha256"), text("spans").alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.9 or more on 3-word shingles."""
    return shingle_join.similar_components(_table(spark, tables_dir, "documents"), width=3, percent=90)


def whole_documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place documents whole in as few sequences of 2,048 tokens as best fit finds."""
    return best_fit.pack_whole_documents(_table(spark, tables_dir, "documents"), tokenizer_path(), CLOSING_ID)
