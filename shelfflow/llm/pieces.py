"""Encoding and decoding with a SentencePiece model of the merge type, by backtracking.

The encoder takes the longest piece that fits at a position.  A piece may follow
another only if merging the text of both again gives the same two pieces.  Where no
piece may follow, the position is marked as failed, and the piece before it is
replaced by a shorter one.  A sequence of pieces of which all neighbours are compatible
is the one that merging the whole text would give, so results are exact.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shelfflow.llm.storage import in_pieces

SPACE = "▁"  # the model's own sign for a space
# A new line, or spaces with the letters or the other marks after them: no piece reaches over the end of one.
# The expression library counts ² as a letter, which the models join with marks.
UNIT = re.compile(r" *[^\W\d_²]+| *(?:[^\w \n]|[\d_²])+|\n| +")
# Encodings of up to twice this many different units are kept in a task's memory, and answers for this many pairs.
CACHED_UNITS = 300_000
CACHED_PAIRS = 200_000
LONGEST_CACHED = 64
NEVER = float("-inf")


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Remembered(dict):
    """What was found for short units lately: this dictionary, and the one that it was before it was full."""

    before: dict[str, bytes] = {}

    def found(self, unit: str, find: Callable[[], bytes]) -> bytes:
        """What is known of a unit that this dictionary lacks."""
        value = self.before.get(unit) or find()
        if len(unit) < LONGEST_CACHED:
            if len(self) >= CACHED_UNITS:
                self.before = dict(self)
                self.clear()
            self[unit] = value
        return value


class Packed(dict):
    """Ids of pieces, four bytes each; characters that are no pieces have the ids of their ``bytes``."""

    bytes: list[int]

    def __missing__(self, character: str) -> bytes:
        return np.array([self.bytes[b] for b in character.encode()], np.int32).tobytes()


class Pieces:
    """The pieces of a model, with spaces for the model's sign, and which may stand side by side.

    A character that is no piece stands for its UTF-8 bytes, each of which has an id.
    """

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i).replace(SPACE, " ") for i in range(library.vocab_size())]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(len(names))]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.scores = {name: library.get_score(i) for name, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = library.eos_id()
        joins = not all(map(UNIT.fullmatch, self.ids))
        if joins or library.normalize("ﬁ  a ") != "▁ﬁ▁▁a▁" or self.bytes[0] == library.unk_id():
            raise ValueError("the model rewrites texts, joins words or has no pieces for bytes")
        # The longest piece, or nothing, that a piece starts with.
        prefix = lambda name: next((name[:n] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), "")
        self.shorter = {name: prefix(name) for name in self.ids}
        self.written = [name.encode() for name in names]
        for i, name in enumerate(names):
            if library.is_control(i):
                self.written[i] = b""
            elif library.is_unknown(i):
                self.written[i] = " ⁇ ".encode()
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])
        self.spaced = {i for name, i in self.ids.items() if name.startswith(" ")}
        opening = [text[1:] if i in self.spaced else text for i, text in enumerate(self.written)]
        self.written_twice = pa.array(self.written + opening, pa.large_binary())
        self.silent = np.array([not text for text in self.written])
        self.packed = Packed({name: np.int32(i).tobytes() for name, i in self.ids.items()})
        self.packed.bytes = self.bytes
        self.compatible = lru_cache(CACHED_PAIRS)(self.merge_to)

    def merge_to(self, left: str, right: str) -> bool:
        """Whether the text of two pieces merges to just these two.

        The best-scored neighbours merge first, and the leftmost of equals.
        """
        parts, border, score = list(left + right), len(left) - 1, self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while len(scores) > 1:
            best = max(scores)
            at = scores.index(best)
            if at == border or best == NEVER:
                return False
            parts[at] += parts.pop(at + 1)
            del scores[at]
            border -= at < border
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
        return scores[0] == NEVER

    def finder(self) -> ahocorasick.Automaton:
        """An automaton that finds all pieces; its values are their lengths."""
        automaton = ahocorasick.Automaton()
        for name in self.ids:
            automaton.add_word(name, len(name))
        automaton.make_automaton()
        return automaton


class PieceEncoder:
    """Encodes texts to ids and ids back to texts."""

    def __init__(self, model: bytes) -> None:
        self.pieces = Pieces(model)
        self.matches = self.pieces.finder()
        self.known = Remembered()

    def split(self, text: str) -> list[str]:
        """The pieces of one unit."""
        longest = [text[end + 1 - length : end + 1] for end, length in self.matches.iter_long(text)]
        if sum(map(len, longest)) != len(text):
            return self.backtrack(text, [], self.longest_at(text, 0))  # some characters are no pieces
        for known, fits in enumerate(map(self.pieces.compatible, longest, longest[1:]), 1):
            if not fits:
                return self.backtrack(text, longest[:known], self.pieces.shorter[longest[known]])
        return longest

    def longest_at(self, text: str, at: int) -> str:
        """The longest piece that starts at a place, or the character there if none does."""
        end, length = next(self.matches.iter_long(text, at), (-1, 0))
        return text[at : end + 1] if end + 1 - length == at and length else text[at : at + 1]

    def backtrack(self, text: str, found: list[str], piece: str) -> list[str]:
        """Complete the pieces ``found`` so far; the next one is ``piece`` or a shorter one."""
        compatible, shorter, longest_at = self.pieces.compatible, self.pieces.shorter.get, self.longest_at
        failed = bytearray(len(text) + 1)
        last, at = found[-1] if found else "", sum(map(len, found))
        while at < len(text):
            while piece and (failed[at + len(piece)] or at and not compatible(last, piece)):
                piece = shorter(piece)
            if piece:
                found.append(piece)
                last, at = piece, at + len(piece)
                piece = longest_at(text, at) if at < len(text) else ""
            else:
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
                last, piece = found[-1] if found else "", shorter(piece)
        return found

    def unit(self, unit: str) -> bytes:
        """The ids of a unit, four bytes each."""
        return self.known.found(unit, lambda: b"".join(map(self.pieces.packed.__getitem__, self.split(unit))))

    def encode(self, text: str, end: bool = False) -> np.ndarray:
        """The ids of a text, and the end id if asked for."""
        # The model puts one space before every text but the empty one, and its sign in a text counts as a space.
        units = UNIT.findall(" " + text.replace(SPACE, " ")) if text else []
        found = list(map(self.known.get, units))
        if None in found:
            found = [ids or self.unit(unit) for ids, unit in zip(found, units)]
        if end:
            found.append(np.int32(self.pieces.end).tobytes())
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the space that the model puts first; bytes that are no text give U+FFFD each.

        Control ids have no text, and bytes before and after one make no character together.
        """
        written = self.pieces.written
        runs = [list(run) for has_text, run in groupby(ids, lambda i: bool(written[i])) if has_text]
        texts = [b"".join(map(written.__getitem__, run)).decode(errors="surrogateescape") for run in runs]
        if runs and runs[0][0] in self.pieces.spaced:
            texts[0] = texts[0][1:]
        return re.sub("[\udc80-\udcff]", "�", "".join(texts))

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """``decode`` for many lists at once."""
        ids = lists.flatten().to_numpy()
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ends = np.cumsum(sizes)
        silent = np.append(self.pieces.silent[ids], False)
        silent[ends - 1] = False  # control ids at the end do no harm
        if not silent.any():
            # The written pieces stand in the array twice, the second time without a space in front.
            places = ids.astype(np.int64)
            places[(ends - sizes)[sizes > 0]] += len(self.pieces.written)
            ends = pa.array(np.concatenate([[0], ends]), pa.int64())
            runs = pa.LargeListArray.from_arrays(ends, self.pieces.written_twice.take(pa.array(places)))
            with suppress(pa.ArrowInvalid):  # some bytes are no text
                return pc.binary_join(runs, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()).cast(pa.string())
        return pa.array([self.decode(x or []) for x in lists.to_pylist()], pa.string())


@lru_cache(1)
def shared_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find the units of earlier ones."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes, end: bool = True) -> DataFrame:
    """``doc_id``, ``ids``: the ids of every whole text, by default with the end id after them.

    Null and empty texts have no ids but the end id.  Repeated rows stay, other
    columns are left out, and an empty table gives an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        for batch in in_pieces(batches):
            ids = [encoder.encode(text or "", end) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": lists})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids``, ``text``: the text that each row's ids stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        for batch in in_pieces(batches):
            yield batch.append_column("text", encoder.decode_lists(batch.column("ids")))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
