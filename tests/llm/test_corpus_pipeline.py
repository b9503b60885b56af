"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import corpus_pipeline
from hortiflux.llm.personal_data import sure_spans
from hortiflux.llm.storage import numbered

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_wrong_and_missing_languages_are_corrected(spark):
    english, german = "the cat and the dog went to the sea", "der Hund und die Katze gingen an das Meer"
    rows = [(k, f"{(english, german)[k % 2]} {'abc'[k % 3]}", ("en", "de")[k % 2], "s", 40) for k in range(60)]
    rows += [(90, english, "de", "s", 40), (91, german, None, "s", 40), (92, "12 34", "en", "s", 5)]
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert found == {k: ("en", "de")[k % 2] for k in [*range(60), 90, 91]}


def test_texts_without_own_id_are_kept(spark):
    texts = {k: " ".join(f"{k}{n}" for n in range(12)) for k in "abcdef"}
    ids = {"a": [None], "b": [None, 4], "c": [7], "d": [7], "e": [9, 2, None], "f": [None]}
    docs = spark.createDataFrame([(i, texts[k], "en", "s", 40) for k, own in ids.items() for i in own], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = {(r["doc_id"], r["text"][0]) for r in kept.collect()}
    assert found == {(None, "a"), (4, "b"), (7, "c"), (7, "d"), (2, "e"), (None, "f")} and kept.count() == 6
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert sorted(r["text"][0] for r in mixed.collect()) == list("abcdef")


def test_stored_rows_keep_their_numbers(spark, scratch):
    docs = spark.range(500).selectExpr("id % 7 AS doc_id", "'t' AS text", "0 AS row_path").repartition(6)
    docs.write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    for table in (stored, stored.where("doc_id > 0"), docs):
        rows = numbered(table, "number")
        first = {r["number"]: r["doc_id"] for r in rows.collect()}
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
        assert {r["number"]: r["doc_id"] for r in rows.select("number", "doc_id").collect()} == first
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(first) == table.count() and rows.columns == [*table.columns, "number"]


def test_columns_named_like_the_pipelines_own(spark):
    docs = spark.createDataFrame([(1, "one two three", "en", "s", 13, 5, "x")], SCHEMA + ", document_row int, mixed_copies string")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert [tuple(r) for r in stage(spark, docs, "").collect()] == [tuple(r) for r in docs.collect()]


def test_numbers_of_thousands_of_digits():
    assert sure_spans("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]
