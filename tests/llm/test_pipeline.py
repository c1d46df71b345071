"""The corpus pipeline on small built tables. Texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write(spark, folder, docs):
    rng = random.Random(8)
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, rng.randint(0, 1), 0) for i in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeior", k=5)) for _ in range(500)]
    docs = [(i, " ".join(rng.choices(words, k=80)), "en", "a", 1) for i in range(40)]
    docs += [(50, docs[3][1], "en", "a", 1), (51, "12 34 !!", "en", "b", 1), (52, None, None, None, None)]
    docs += [(53, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi", "en", "a", 1)]
    docs += [(54, docs[5][1][:200] + " password=abcdefghijklmnop1", "en", "a", 1)]
    write(spark, tmp_path, docs)
    kept, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r.doc_id: r.text for r in kept.collect()})
    everyone = set(range(40)) | {54}
    assert [set(s) for s in seen] == [everyone | {50, 53}, everyone | {53}, everyone, everyone]
    assert seen[-1][54].endswith(" [SECRET]") and seen[-1][3] == docs[3][1]
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert mixed and all(r.copies >= 1 and r.doc_id in everyone for r in mixed)


def test_empty_documents(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_repeated_rows_null_ids_and_missing_marks(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeior", k=5)) for _ in range(500)]
    docs = [(i, " ".join(rng.choices(words, k=60)), None, "a", 1) for i in range(20)]
    docs += [docs[4], docs[4], (None, " ".join(rng.choices(words, k=60)), None, None, None), (30, "12 !", None, "a", 1)]
    write(spark, tmp_path, docs)
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    lettered = corpus_pipeline.keep_known_languages(spark, table, str(tmp_path))
    assert lettered.count() == 23  # no row is marked with a language, so only the one without letters goes
    once = corpus_pipeline.keep_one_of_near_copies(spark, lettered, str(tmp_path))
    assert sorted(r.doc_id for r in once.where("doc_id is not null").collect()) == list(range(20))
    assert once.where("doc_id is null").count() == 1
    mixed = corpus_pipeline.mix_domains(spark, once.withColumn("rate", once.n_chars), str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "rate", "copies"]
    assert mixed.where("doc_id is null").count() <= 1 and mixed.where("rate is null or copies < 1").count() == 0
