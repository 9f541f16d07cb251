"""Byte-pair encoding and decoding with a word-end vocabulary.

Texts are normalised and split into words as the vocabulary file asks.  A word's
parts stand in one short array beside the ranks of their adjacent pairs; the
lowest rank is found by scanning, its boundary goes, and the two ranks next to it
are looked up again.  Long words, such as text without spaces, take a heap for the scan.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelfflow.llm.storage import in_pieces

WORD_END = "</w>"
NEVER = 1 << 60
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
# Beyond ASCII, the tokenizer library's own tables say what a letter or a digit is.
WORDS = Split(Regex(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"), "removed", invert=True)
# Latin letters with accents are letters in every version of those tables.
COMMON_LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u017f]+")
# Encodings of this many different chunks and words are kept in a task's memory.
CACHED_CHUNKS = 300_000
CACHED_WORDS = 100_000
# Scanning takes time with the square of a word's length; words of more bytes use a heap.
LONGEST_SCANNED = 200

# Number of ids, the ids in decimal joined by spaces, and the decoded tokens.
Written = tuple[int, str, str]
NOTHING: Written = (0, "", "")


def vocabulary(path: str | None = None) -> str:
    """A tokenizer file's content; by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The visible character that stands for each byte: itself, or the next free one from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes texts to token ids, and ids back to text, with one vocabulary file."""

    def __init__(self, content: str) -> None:
        file = json.loads(content)
        self.ids: dict[str, int] = file["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.characters = byte_characters()
        self.word = lru_cache(CACHED_WORDS)(self.written_word)
        self.known: dict[str, Written] = {"": NOTHING}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word: merge the adjacent pair of lowest rank until none can be merged."""
        rank = self.ranks.get
        plain = word.isascii() and word.isalpha()
        parts = list(word) if plain else [self.characters[b] for b in word.encode()]
        parts[-1] += WORD_END
        if len(parts) > LONGEST_SCANNED:
            return [self.ids[p] for p in self.merge_long_word(parts)]
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return [self.ids[p] for p in parts]

    def merge_long_word(self, parts: list[str | None]) -> list[str]:
        """The same merges in the same order, with the adjacent ranks in a heap."""
        n, rank = len(parts), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        while heap:
            _, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] != left or j == n or parts[j] != right:
                continue  # one of the two has been merged with another part
            parts[i], parts[j] = left + right, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (r := rank(pair := (parts[a], parts[after[a]]))) is not None:
                    heappush(heap, (r, a, *pair))
        return [p for p in parts if p is not None]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` as the vocabulary writes them, joined by spaces."""
        return " ".join([self.tokens[i] for i in ids])

    def written_word(self, word: str) -> Written:
        ids = self.encode_word(word)
        return len(ids), " ".join(map(str, ids)), self.decode(ids)

    def words(self, chunk: str) -> list[str]:
        """The normalised words of a piece of text that holds no special token."""
        if chunk.isascii():
            lower = chunk.lower()
            return [lower] if lower.isalpha() else ASCII_WORDS.findall(lower)
        # Letter by letter: no letter's lower case depends on its place in the word.
        lower = "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))
        return [lower] if lower.isalpha() and COMMON_LETTERS.fullmatch(lower) else [w for w, _ in WORDS.pre_tokenize_str(lower)]

    def written(self, chunk: str) -> Written:
        """The encoding of a chunk without spaces; special tokens written in it count as such."""
        parts = self.at_special.split(chunk) if self.at_special.search(chunk) else [chunk]
        found = []
        for k, part in enumerate(parts):
            found += [(1, str(self.special[part]), part)] if k % 2 else map(self.word, self.words(part))
        whole = found[0] if len(found) == 1 else joined(found)
        if len(chunk) < 64 and len(self.known) < CACHED_CHUNKS:
            self.known[chunk] = whole
        return whole

    def round_trip(self, text: str) -> Written:
        """Number of ids, the ids in decimal joined by spaces, and the decoded text.

        No token reaches over a space or line end, so the chunks between them
        are encoded once each and looked up afterwards.
        """
        chunks = text.replace("\n", " ").split(" ")
        found = list(map(self.known.get, chunks))
        return joined([self.written(c) if f is None else f for c, f in zip(chunks, found)] if None in found else found)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return [int(i) for i in self.round_trip(text)[1].split()]


def joined(parts: list[Written]) -> Written:
    """One encoding of parts that follow each other."""
    parts = [p for p in parts if p is not NOTHING]
    if not parts:
        return NOTHING
    counts, ids, tokens = zip(*parts)
    return sum(counts), " ".join(ids), " ".join(tokens)


@lru_cache(1)
def shared_encoder(content: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    return WordEncoder(content)


def encode_documents(docs: DataFrame, content: str) -> DataFrame:
    """``doc_id``, ``ids``: the token ids of every whole text; none for a null or empty text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content)
        for batch in in_pieces(batches):
            ids = [np.array(encoder.round_trip(t or "")[1].split(), np.int32) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, content: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` of every whole text.

    The digests let two encoders be compared without keeping their ids; a null
    text counts as empty.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content)
        for batch in in_pieces(batches):
            done = [encoder.round_trip(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array([n for n, _, _ in done], pa.int64()),
                    "ids_sha256": pa.array([sha256(ids.encode()).hexdigest() for _, ids, _ in done], pa.string()),
                    "decoded_sha256": pa.array([sha256(text.encode()).hexdigest() for _, _, text in done], pa.string()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
