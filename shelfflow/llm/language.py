"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of letter trigrams.  Every language has a
few centroids, clustered from its own texts; a text gets the language of the
centroid with the highest cosine and is rejected if even that one is further away
than nearly all texts of that language and length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfflow.llm.storage import in_pieces, quoted

BINS = 1 << 13
UNKNOWN = "und"
# Share of a language's own texts that its bound may reject.
ODD_SHARE = 0.01
# Trigrams in the openings of texts for which bounds are set; short texts are
# less like their centroid than long ones.
LENGTHS = 2 ** np.arange(13)
# ASCII bytes other than letters separate words; all other bytes are letters.
SEPARATE = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def trigrams(text: str | None) -> np.ndarray | None:
    """The text's hashed letter trigrams in order; None if it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(SEPARATE).split())
    b = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint16)
    grams = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(7)
    return (grams % BINS).astype(np.uint16)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed letter trigrams; None if it has no letter."""
    grams = trigrams(text)
    return None if grams is None else np.bincount(grams, minlength=BINS).astype(float)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vector; the square root keeps long texts from being ruled by few trigrams."""
    vector = np.sqrt(counts) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


def cluster(vectors: np.ndarray, k: int, seed: int = 42, steps: int = 12) -> np.ndarray:
    """Up to ``k`` unit centroids by spherical k-means.

    Those with less than a quarter of an even share of the vectors are left out: they
    stand for odd texts, such as a few that are mostly in another language.
    """
    centroids = vectors[np.random.default_rng(seed).permutation(len(vectors))[:k]]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= max(1.0, len(vectors) / (4 * k))]


def least_cosines(vectors: np.ndarray, openings: list[np.ndarray], idf: np.ndarray, k: int) -> np.ndarray:
    """For each of ``LENGTHS``, the cosine that all but ``ODD_SHARE`` of a language's texts reach.

    Each half of the texts is measured against centroids of the other half, as new
    texts will be.  ``openings`` holds the first trigrams of each text.  A length that
    few texts have gets the bound of the next shorter one; a single text gives no bounds.
    """
    half = len(vectors) // 2
    if not half:
        return np.full(len(LENGTHS), np.nan)
    cosines: list[list[float]] = [[] for _ in LENGTHS]
    for known, new in ((vectors[:half], openings[half:]), (vectors[half:], openings[:half])):
        centroids = cluster(known, k)
        for grams in new:
            for found, length in zip(cosines, LENGTHS[LENGTHS <= len(grams)]):
                opening = weighted(np.bincount(grams[:length], minlength=BINS), idf)
                found.append(float((centroids @ opening).max()))
    bounds, bound = [], 0.0
    for found in cosines:
        if len(found) >= min(50, half):
            bound = float(np.quantile(found, ODD_SHARE))
        bounds.append(bound)
    return np.array(bounds)


@dataclass
class LanguageModel:
    """Trigram weights, centroids with their languages, and their least cosines by length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its centroid, and whether the text is too far from all of them."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        used = np.flatnonzero(counts)
        vector = np.sqrt(counts[used]) * self.idf[used]
        cosines = self.centroids[:, used] @ vector / max(float(np.linalg.norm(vector)), 1e-12)
        best = int(cosines.argmax())
        score = float(min(1.0, max(0.0, cosines[best])))
        least = np.interp(np.log2(max(1.0, counts.sum())), np.log2(LENGTHS), self.least[best])
        return self.languages[best], score, score < least


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with letters, and how many of them hold each trigram, over all rows."""

    def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS + 1, np.int64)
        for batch in in_pieces(batches):
            for text in batch.column("text").to_pylist():
                if (counts := trigram_counts(text)) is not None:
                    total[:BINS] += counts > 0
                    total[BINS] += 1
        yield pa.record_batch({"bin": pa.array(range(BINS + 1), pa.int32()), "docs": pa.array(total)})

    found = np.zeros(BINS + 1, np.int64)
    sums = docs.select("text").mapInArrow(partial_counts, "bin int, docs long").groupBy("bin").agg(F.sum("docs").alias("docs"))
    for row in sums.collect():
        found[row["bin"]] = row["docs"]
    return int(found[BINS]), found[:BINS]


def train(labelled: DataFrame, per_language: int = 2000, centroids: int = 8) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of the given rows, all with a language.

    Trigram weights count every row.  Centroids come from a sample of about
    ``per_language`` rows of each language, chosen by a hash of the text so that
    reruns agree; each language's sample is clustered in a task of its own.
    """
    n, docs = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + docs)) + 0.1

    rates = [x for row in labelled.groupBy("lang").count().collect() for x in (row["lang"], per_language / row["count"])]
    if not rates:
        return LanguageModel(idf, np.zeros((0, BINS)), [], np.zeros((0, len(LENGTHS))))
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    chosen = place < F.element_at(F.create_map(*map(F.lit, rates)), F.col("lang"))
    sample = labelled.where(chosen).select("lang", "text").distinct()

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors, openings = np.empty((len(rows), BINS), np.float32), []
        # In a seeded order of their own, as rows arrive in any order.
        for grams in map(trigrams, rows["text"].sort_values().sample(frac=1, random_state=42)):
            if grams is not None:
                vectors[len(openings)] = weighted(np.bincount(grams, minlength=BINS), idf)
                openings.append(grams[: LENGTHS[-1]].copy())
        if not openings:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        vectors = vectors[: len(openings)]
        found = cluster(vectors, centroids)
        least = least_cosines(vectors, openings, idf, centroids)
        return pd.DataFrame({"lang": key[0], "centroid": list(found), "least": [least] * len(found)})

    rows = sample.groupBy("lang").applyInPandas(fit, "lang string, centroid array<double>, least array<double>").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    least = np.array([r["least"] for r in rows], float).reshape(-1, len(LENGTHS))
    if rows:
        # A language with a single text takes the lowest bounds of the others.
        least = np.where(np.isnan(least), np.fmin.reduce(least), least)
    return LanguageModel(
        idf, np.array([r["centroid"] for r in rows]).reshape(-1, BINS), [r["lang"] for r in rows], least
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``rejected`` of every whole text.

    A text without letters (or null) gets ``und`` and score 0 and is rejected.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = [model.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array([x[0] for x in found], pa.string()),
                    "score": pa.array([x[1] for x in found], pa.float64()),
                    "rejected": pa.array([bool(x[2]) for x in found], pa.bool_()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows whose text is in a language that the model has learned, with all their columns.

    Each row is judged by its own text, whatever ids other rows have.  Null texts and
    those without letters go.
    """

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            rejected = [bool(model.predict(text)[2]) for text in batch.column("text").to_pylist()]
            yield batch.select(["row"]).filter(pa.array([not x for x in rejected], pa.bool_()))

    rows = docs.select(F.struct(*quoted(docs.columns)).alias("row"), "text")
    return rows.mapInArrow(known, T.StructType([rows.schema["row"]])).select("row.*")
