"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables_dir) and works on all that the stage
before has kept; between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux.llm import language, mixing, packing, personal_data, shingle_join
from hortiflux.llm.queries import END_ID, tokenizer_path
from hortiflux.llm.storage import free_name, numbered, written
from hortiflux.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language (no letters) and label the others by their text."""
    return language.keep_identified(docs, language.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id (null last) of every group connected by a
    Jaccard similarity of 0.8 or more on 5-word shingles, whatever ids the others have."""
    row = free_name(docs, "document_row")  # doc_id may be null or repeated
    rows = numbered(docs, row)
    groups = shingle_join.similar_components(rows, width=5, percent=80, key=row).select(row, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = (rows.select(row, "doc_id").join(groups, row)
            .groupBy("component_id").agg(F.min(order)[row].alias(row)).select(row))
    return rows.join(kept, row).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind and bring n_chars up to date."""
    redacted = personal_data.redact_documents(docs, personal_data.fit_detector(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its share of all words."""
    row, times, copy = (free_name(docs, name) for name in ("document_row", "mixed_copies", "mixed_copy"))
    rows = numbered(docs, row)
    copies = mixing.mix_sources(rows, key=row).select(row, F.col("copies").cast("int").alias(times)).where(F.col(times) > 0)
    return rows.join(copies, row).withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut all token ids into pieces and place them in sequences of at most 4,096."""
    return packing.pack_documents(docs, tokenizer_path(), END_ID)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
