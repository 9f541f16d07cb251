"""Next documents, and chunk boundaries, against plain loops."""

import random

import numpy as np
import pytest

from shelfflow.llm import chunks, neighbours


@pytest.mark.parametrize("spread", [1, 10**12])
def test_next_documents_of_dense_and_sparse_ids(spark, spread):
    ids = [spread * i + i % 3 for i in range(-50, 450)]
    rows = [(i, None if i % 7 == 0 else f"text {i}", "clash") for i in ids]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, guest string").repartition(5)
    texts = {i: t for i, t, _ in rows}
    ids = sorted(ids)
    want = {i: (texts[i], texts[j]) for i, j in zip(ids, ids[1:] + ids[:1])}
    found = neighbours.with_next_document(docs, rows=40).collect()
    assert len(found) == len(rows) and {r["doc_id"]: (r["text"], r["next_text"]) for r in found} == want
    assert len(neighbours.range_starts(docs, 40)) > 8
    alone = neighbours.with_next_document(docs.where(f"doc_id = {ids[1]}")).first()
    assert alone["next_text"] == alone["text"]
    assert neighbours.with_next_document(docs.limit(0)).count() == 0


def test_chunks_equal_a_loop_over_bytes():
    rng = np.random.default_rng(8)
    for size in (0, 1, 15, 200, 5000):
        data = rng.integers(97, 100 + size % 20, size).astype(np.uint8).tobytes()
        ends, start, value = [], 0, 0
        for at, byte in enumerate(data):
            value = (2 * value + int(chunks.GEAR[byte])) % 2**32
            length = at + 1 - start
            bits = chunks.HARD_BITS if length < chunks.WANTED else chunks.EASY_BITS
            if length >= chunks.LEAST and value >> (32 - bits) == 0 or length == chunks.MOST or at + 1 == size:
                ends.append(at + 1)
                start = at + 1
        assert chunks.chunk_ends(data) == ends
