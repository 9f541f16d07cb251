"""Corpus operators on small made-up tables with nulls, repeats, empty and long texts."""

import json

import numpy as np
import pytest

import corpus_pipeline
from shelfflow.llm import bpe, components, language, lines, mixing, simhash, tool_calls, vectors

DOCS = "doc_id long, text string, lang string, source string, keys string, root long"
LINE = "a line that many of the documents share"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"{LINE}\nown words of text number {i} " + "word " * i, "en", "a" if i % 3 else None) for i in range(30)]
    rows += [(30, None, None, None), (31, "", "en", "b"), (32, "x" * 200_000, "en", "b"), (33, rows[5][1], None, "b")]
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS)


def test_repeated_lines_stay_once(docs):
    found = {r["document"]["doc_id"]: r for r in lines.drop_repeated_lines(docs).collect()}
    assert len(found) == 34
    assert [i for i, r in found.items() if LINE in (r["document"]["text"] or "")] == [33]
    assert found[30]["n_lines"] == 1 and found[30]["document"]["text"] is None
    assert found[0]["n_dropped"] == 1 and found[0]["document"]["keys"] == "clash"


def test_near_duplicates_equal_brute_force(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: r["fingerprint"] & (2**64 - 1) for i, r in found.items()}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r["component_id"] for i, r in found.items()} == root


def test_full_buckets_link_the_same_pairs(spark):
    values = sorted({(7 << 40) ^ (1 << a) ^ (1 << b) for a in range(8) for b in range(8)})
    prints = spark.createDataFrame([(v,) for v in [*values, 1]], "fingerprint long")
    found = components.connected_components(simhash._flipped_links(prints, 2)).collect()
    assert {r["node"]: r["root"] for r in found} == {v: values[0] for v in values[1:]}


def test_chain_has_one_root(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {91: 90}


def test_mix_meets_its_targets(docs):
    found = mixing.mixed_sizes(docs).collect()
    taken, target = {}, {}
    for r in found:
        assert r["taken"] <= 3 * r["size"]
        taken[r["target"]] = taken.get(r["target"], 0) + r["taken"]
        target[r["target"]] = r["target"]
    assert all(abs(taken[t] - t) <= 0.1 * t + 1 for t in target)
    assert sum(r["copies"] for r in found) == mixing.mix_documents(docs).count()


def test_mix_keeps_sources_without_words(spark):
    rows = [(1, "some words", "a"), (2, None, "b"), (3, "", "b"), (4, " \n", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["size"], r["target"], r["copies"]) for r in mixing.mixed_sizes(table).collect()}
    assert found == {1: (2, 2.0, 1), 2: (0, 0.0, 0), 3: (0, 0.0, 0), 4: (0, 0.0, 0)}
    assert mixing.mixed_sizes(table.where("doc_id > 1")).count() == 3


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    points = np.vstack([base, base[:10] + 0.05 * rng.standard_normal((10, 16)), base[:1], base[:1]]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(100 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i]["n_links"] for i in range(len(points))] == links.tolist()
    assert all(found[100 + i]["n_links"] == 0 and found[100 + i]["kept"] for i in range(4))
    assert found[50]["component_id"] == found[40]["component_id"] == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, 0.0, 0.01 * i]) for i in range(6)] + [(10, [1.0, 0.0]), (11, [1.0, 0.1]), (12, [0.0, 1.0]), (20, [2.0])]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {i: (r["n_links"], r["component_id"]) for i, r in found.items()} == {i: (5, 0) for i in range(6)} | {
        10: (1, 10), 11: (1, 10), 12: (0, 12), 20: (0, 20)
    }


def test_near_copies_are_dropped_row_by_row(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(50))
    # Made-up rows: id 2 has a copy of document 1 and a text of its own; id 3 is there twice.
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("c")), (4, text("c")), (5, text("d"))]
    found = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, found)) == [(1, text("a")), (2, text("b")), (3, text("c")), (5, text("d"))]


def test_languages_and_rejection(spark):
    # Made-up texts in two invented languages.
    rows = [(i, ("the thing and that " if i % 2 else "der und die ein ") * (i + 1), "en" if i % 2 else "de") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.select("text", "lang"))
    odd = spark.createDataFrame([(1, None), (2, "12 &&"), (3, "漢字漢字漢字"), (4, "the thing")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify_languages(odd, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 4)] == ["und", "und", "en"]
    assert [found[i]["rejected"] for i in (1, 2, 3, 4)] == [True, True, True, False]


def test_unlearned_language_is_rejected_and_short_texts_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) >= 100")
    new = "doc_id % 4 = 0"
    share = lambda table, model: language.identify_languages(table, model).agg({"rejected": "count_if"}).first()[0] / table.count()
    for left_out in ("de", "fr"):
        known = docs.where(f"lang <> '{left_out}'")
        model = language.train(known.where(f"not {new}").select("text", "lang"))
        assert share(docs.where(f"lang = '{left_out}'"), model) > 0.95
        assert share(known.where(new), model) < 0.06
        assert share(known.where(new).selectExpr("doc_id", "substring(text, 1, 30) as text"), model) < 0.06


def test_tool_calls_are_linked_and_ordered(spark):
    kinds = "conv_id long, turn long, role string, text string, call_id string, after string, tool string, arguments string"
    # Made-up calls: the first uses a later one's result; two wait for each other.
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "assistant", None, "a", "b", "add", '{"y": 2, "x": 1}'),
        (1, 2, "assistant", None, "b", None, "add", '{"x": "1"}'),
        (1, 3, "tool", "3", "a", None, None, None),
        (1, 4, "tool", "?", "zz", None, None, None),
        (1, 5, "assistant", None, "c", "d", "add", "{}"),
        (1, 6, "assistant", None, "d", "c", "add", None),
    ]
    tools = spark.createDataFrame([("add", {"x": "integer", "y": "integer"}, ["x"])], "tool string, properties map<string,string>, required array<string>")
    found = tool_calls.format_chats(spark.createDataFrame(rows, kinds), tools).collect()
    order = [r["turn"] for r in sorted(found, key=lambda r: (r["place"], r["depth"], r["step"], r["turn"]))]
    by_turn = {r["turn"]: r for r in found}
    assert order.index(2) < order.index(1) < order.index(3)
    assert by_turn[1]["message"] == '{"arguments":{"x":1,"y":2},"content":null,"id":"a","name":"add","role":"assistant"}'
    assert by_turn[2]["errors"] == ["wrong type x"] and by_turn[4]["status"] == "orphan"
    assert by_turn[5]["status"] == by_turn[6]["status"] == "cyclic"


def test_no_text_of_malformed_arguments_is_lost(spark):
    kinds = "conv_id long, turn long, role string, text string, call_id string, after string, tool string, arguments string"
    # Made-up calls with broken JSON, a repeated key, several ways to write a number, and a text that looks like one.
    written = ['{"x": 1', '{"x": 1, "x": 2}', '{"x": 1e2, "y": [100, 2.50]}', '{"x": 100.0, "note": "a \\"q\\" [1.0,2.0]"}', None]
    rows = [(1, t, "assistant", None, str(t), None, "add", a) for t, a in enumerate(written)]
    tools = spark.createDataFrame([("add", {"x": "number"}, ["x"])], "tool string, properties map<string,string>, required array<string>")
    found = {r["turn"]: json.loads(r["message"])["arguments"] for r in tool_calls.format_chats(spark.createDataFrame(rows, kinds), tools).collect()}
    assert found == {0: written[0], 1: written[1], 2: {"x": 100, "y": [100, 2.5]}, 3: {"note": 'a "q" [1.0,2.0]', "x": 100}, 4: None}
    assert isinstance(found[2]["x"], int) and isinstance(found[3]["x"], int)


def plane_vectors(n):
    """Vectors along few main directions, half of them near another one."""
    rng = np.random.default_rng(1)
    main = np.linalg.qr(rng.standard_normal((32, 8)))[0]
    some = lambda: rng.standard_normal((n // 2, 8)) @ main.T + 0.1 * rng.standard_normal((n // 2, 32))
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    one, aside = unit(some()), some()
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    cosine = rng.uniform(0.9, 0.93, (n // 2, 1))
    return np.vstack([one, cosine * one + np.sqrt(1 - cosine**2) * aside])


@pytest.mark.parametrize("n,exact,least", [(12_000, False, 0.99), (3_000, True, 1.0)])
def test_links_between_vectors_along_few_directions(spark, n, exact, least):
    points = plane_vectors(n)
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = vectors.near_vectors(table, exact=exact).select("vec_id", "n_links").toPandas().set_index("vec_id")["n_links"]
    links = np.concatenate([(points[k : k + 1000] @ points.T >= 0.9).sum(axis=1) - 1 for k in range(0, n, 1000)])
    assert (found.sort_index().to_numpy() <= links).all()
    assert found.sum() >= least * links.sum() > 0


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert lines.drop_repeated_lines(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert mixing.mix_documents(empty).count() == 0
    assert bpe.encode_documents(empty, bpe.vocabulary()).count() == 0
    model = language.train(empty.select("text", "lang"))
    assert language.identify_languages(empty, model).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
