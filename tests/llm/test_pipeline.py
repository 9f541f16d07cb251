"""Every stage of the corpus pipeline on made-up rows: repeated ids, clashing and odd names, nulls, no rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, `rejected` string, `x``y` long"
WORDS = {"en": ["the", "thing", "that", "with", "which", "house"], "de": ["der", "und", "eine", "nicht", "sich", "haus"]}


def sentence(lang, k):
    return " ".join(random.Random(k).choices(WORDS[lang], k=200))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, sentence(lang, i), lang, "ab"[i % 2]) for i in range(40) for lang in ("en", "de")]
    # One id has a text to keep, one without letters and one in unknown letters; a text is there twice.
    rows += [(7, "12 34", "en", "a"), (7, "漢字" * 40, None, "a"), (90, None, None, None), (91, "", "en", "b"), (92, rows[0][1], "en", "a")]
    return spark.createDataFrame([(*r, len(r[1] or ""), "dot", "clash", 1) for r in rows], SCHEMA)


def test_rejected_rows_leave_others_of_their_id(spark, docs):
    kept = corpus_pipeline.known_languages(spark, docs, "").collect()
    assert len(kept) > 75
    assert sorted(r["text"] for r in kept if r["doc_id"] == 7) == sorted(sentence(lang, 7) for lang in WORDS)
    assert not {90, 91} & {r["doc_id"] for r in kept}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, docs, name, stage):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert {(r["a.b"], r["rejected"], r["x`y"]) for r in found.collect()} == {("dot", "clash", 1)}
    assert stage(spark, docs.limit(0), "").count() == 0


def test_whole_pipeline(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    ids = {r["doc_id"] for r in found}
    assert 90 not in ids and 91 not in ids and 92 not in ids and len(ids) > 20
    assert all(len(r["ids"]) > 50 for r in found)
