"""Runs of repeated words against a search that tries every period."""

import hashlib
import random
from fractions import Fraction

from shelfflow.llm import periods, queries


def plain_runs(words):
    """All runs, by comparing words at every distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            one, length = words[start : start + q], end - start + q
            smallest = not any(q % d == 0 and one == one[:d] * (q // d) for d in range(1, q))
            if end > start and length >= max(6, 4 * q) and smallest:
                found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found)


def made_up_text(rng):
    some = rng.choice([2, 3, 6, 40])
    words = [f"w{rng.randrange(some)}" for _ in range(rng.randint(0, 150))]
    for _ in range(rng.randint(0, 3)):
        period = [f"w{rng.randrange(some)}" for _ in range(rng.randint(1, 45))]
        at = rng.randint(0, len(words))
        words[at:at] = (period * rng.randint(2, 7))[: -rng.randint(1, len(period))]
    return words


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(7)
    texts = [made_up_text(rng) for _ in range(300)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(words), "clash") for i, words in enumerate(texts)]
    rows += [(300, None, None), (301, "", ""), (302, " \n ", ""), (303, " " + "same " * 50_000, ""), (303, "a b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periods.with_runs(docs).collect()
    digests = {r["doc_id"]: r for r in queries.repeated_periods(docs.where("doc_id < 303")).collect()}
    assert len(found) == len(rows)
    for r in found:
        runs = [tuple(x) for x in r["runs"]]
        if r["doc_id"] >= 300:
            assert runs == ([(0, 50_000, 1)] if r["n_words"] == 50_000 else [])
            assert r["collapsed"] in ("", "same", "a b")
            continue
        words = texts[r["doc_id"]]
        assert runs == plain_runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r["collapsed"] == collapsed and r["n_words"] == len(words)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        assert (r["strongest"] and tuple(r["strongest"])) == best
        row, sha = digests[r["doc_id"]], lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert row["runs_sha256"] == sha("".join(f"{a},{b},{c}\n" for a, b, c in runs))
        assert row["collapsed_sha256"] == sha(collapsed)
        assert (row["n_runs"], row["exponent_milli"]) == (len(runs), best and 1000 * best[1] // best[2])
    assert periods.with_runs(docs.where("doc_id < 0")).count() == 0
