"""Language identification: accuracy on held-out rows, evidence from page and host, odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from campaignflow.llm import language


def test_held_out_documents(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet")).where("length(text) > 40")
    part = F.crc32(F.col("doc_id").cast("string")) % 2
    model = language.train_languages(docs.where(part == 0))
    rest = docs.where(part == 1).select("lang", "text", F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))
    rows = language.identify_languages(rest, model).collect()
    assert sum(r.lang == r.language and r.accepted for r in rows) / len(rows) > 0.98


def test_page_and_host_decide_unclear_texts(spark):
    learn = [("aa bb cc " * 20, "en"), ("xx yy zz " * 20, "fr"), (None, "en"), ("aa", None)]
    model = language.train_languages(spark.createDataFrame(learn, "text string, lang string"))
    rows = [(i, "xx yy zz " * 9, None, "h.fr") for i in range(30)]
    rows += [(100, "q", None, "h.fr"), (101, "q", "en", "other"), (102, "q", "fr", None), (103, None, "fr", "h.fr"), (104, "123 ..", None, ""), (105, "aa bb cc " * 60000, "fr", "h.fr")]
    got = {r.id: r for r in language.identify_languages(spark.createDataFrame(rows, "id int, text string, declared string, host string"), model).collect()}
    assert [got[i].language for i in (0, 100, 101, 102, 103, 104, 105)] == ["fr", "fr", "en", "fr", None, None, "en"]
    assert not got[103].accepted and got[105].accepted and len(got) == len(rows)


def test_job_on_tables(spark, small):
    rows = language.language_job(spark, small).collect()
    assert len({r.doc_id for r in rows if r.page_id is None}) == 200
    assert sum(r.accepted for r in rows) > 0.95 * len(rows)


def test_markup_and_address(spark):
    html = '<HTML dir="x" lang="fr-CA"><style>p{}</style><p>bon&nbsp;jour<!-- x --></p>'
    row = spark.createDataFrame([(html, "https://u@www.A.example.fr:80/x")], "h string, u string").select(
        language.declared_language(F.col("h")), F.trim(language.page_text(F.col("h"))), language.host_of(F.col("u"))
    )
    assert tuple(row.first()) == ("fr", "bon jour", "www.a.example.fr")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    texts = spark.createDataFrame([("a", None, None)], "text string, declared string, host string")
    assert [r.accepted for r in language.identify_languages(texts, language.train_languages(empty)).collect()] == [False]


def test_columns_with_clashing_names_pass_through(spark):
    docs = spark.createDataFrame([("the cat sat", "en"), ("le chat est", "fr")] * 5, "text string, lang string")
    texts = spark.createDataFrame([("the cat", None, "a.b", 1, 2, 3)], "text string, declared string, host string, suffix int, fits int, p0 int")
    found = language.identify_languages(texts, language.train_languages(docs)).first()
    assert tuple(found)[:4] == (1, 2, 3, "en")
