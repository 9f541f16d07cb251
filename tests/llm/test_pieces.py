"""Piece encoding and prefix counts against the library they must equal."""

from functools import lru_cache

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfflow.llm import pieces, token_counts

# Made-up texts with words, spaces, line ends, marks, and characters that are no pieces.
PARTS = ["the", "Thing", " ", "   ", "\n", "\t", "it's", "é", "é", "ΑΣ", "12", "&&&", "▁", "</s>", "漢字", "𓀀", "aaaa", "\0"]
TEXTS = st.lists(st.sampled_from(PARTS) | st.text(max_size=5)).map("".join)


@lru_cache(1)
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_ids_and_decoded_text_equal_the_library(text):
    encoder = pieces.shared_encoder(pieces.model_bytes())
    ids = library().encode(text)
    assert list(encoder.encode(text)) == ids
    assert encoder.decode(ids) == library().decode(ids)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 31_999) | st.integers(0, 258), max_size=8))
def test_any_ids_decode_as_in_the_library(ids):
    assert pieces.shared_encoder(pieces.model_bytes()).decode(ids) == library().decode(ids)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.lists(st.integers(0, 31_999) | st.integers(0, 258), max_size=5) | TEXTS.map(lambda t: library().encode(t)), max_size=5))
def test_lists_of_ids_decode_as_one_by_one(lists):
    encoder = pieces.shared_encoder(pieces.model_bytes())
    found = encoder.decode_lists(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert found == [encoder.decode(ids or []) for ids in lists]


def test_very_long_words_equal_the_library():
    encoder = pieces.shared_encoder(pieces.model_bytes())
    for text in ("abcde" * 20_000, "漢字" * 30_000, " " * 50_000, "the" * 30_000 + "𓀀"):
        assert list(encoder.encode(text)) == library().encode(text)


def test_documents_round_trip(spark):
    texts = ["some words\nand  more", None, "", " ", "x" * 100_000, "some words\nand  more"]
    docs = spark.createDataFrame([(i % 5, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    model = pieces.model_bytes()
    found = pieces.decode_documents(pieces.encode_documents(docs, model), model).collect()
    want = sorted((i % 5, library().encode(t or "") + [2], t or "") for i, t in enumerate(texts))
    assert sorted((r["doc_id"], list(r["ids"]), r["text"]) for r in found) == want
    assert pieces.encode_documents(docs.where(F.lit(False)), model).count() == 0


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_prefix_counts_equal_the_library(text):
    counts = token_counts.shared_counter(pieces.model_bytes()).prefix_counts(text)
    assert counts.tolist() == [len(library().encode(text[:n])) for n in range(len(text) + 1)]


def test_longest_fitting_prefix_of_texts_without_spaces(spark):
    texts = ["漢字" * 600, "https://example.org/" + "abc/def-" * 300, "few words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in token_counts.token_counts(docs, pieces.model_bytes(), 100).collect()}
    for i, text in enumerate(texts):
        tokens = [len(library().encode((text or "")[:n])) for n in range(len(text or "") + 1)]
        assert found[i]["n_tokens"] == tokens[-1]
        assert found[i]["fitting_chars"] == max(n for n, count in enumerate(tokens) if count <= 100)
