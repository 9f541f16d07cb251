"""Find runs of words that repeat with a fixed period, and collapse them to one period.

Words are compared as numbers, over all texts of a batch at once.  Periods up to
SHORTEST_SEEDED are found by comparing the words directly with those a few places
before.  For longer ones, every scale w hashes all stretches of w words and samples the
least hash of each window.  Inside a run with a period between w / 2 and w the sampled
hashes repeat at just that distance, so neighbouring equal ones seed the run, which is
then extended word by word.  A run is missed only if two 64-bit hashes collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfflow.llm.storage import in_pieces

SHORTEST_SEEDED = 4  # periods up to this are scanned directly; a power of two
RUN = "struct<start:long,length:long,period:long>"

Run = tuple[int, int, int]  # start, length, period


def _mixed(x: np.ndarray) -> np.ndarray:
    """Pseudo-random 64-bit numbers, equal for equal input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sliding(best, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` neighbours; ``width`` is a power of two."""
    step = 1
    while step < width:
        x = best(x[:-step], x[step:])
        step *= 2
    return x


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the least hash of some window of ``width`` neighbours."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = _sliding(np.minimum, hashes, width)
    zeros = np.zeros(width - 1, hashes.dtype)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([zeros, least, zeros]), width) == hashes)


def _agreeing(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words in a row agree from ``a`` and ``b`` on, going forwards or backwards."""
    count, size = 0, 64
    while True:
        if step > 0:
            one, other = words[a + count : a + count + size], words[b + count : b + count + size]
        else:
            one, other = (words[max(0, x - count - size + 1) : x - count + 1][::-1] for x in (a, b))
        n = min(len(one), len(other))
        differ = one[:n] != other[:n]
        first = int(differ.argmax()) if n else 0
        if n and differ[first]:
            return count + first
        count += n
        if n < size:
            return count
        size *= 2


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether one period isn't itself made of equal parts."""
    one = words[start : start + period]
    return not any(np.array_equal(one[d:], one[:-d]) for d in range(1, period // 2 + 1) if period % d == 0)


def _short_runs(words: np.ndarray, period: int, least: int) -> list[Run]:
    """Stretches of at least ``least`` words in which words ``period`` apart agree."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    change = np.diff(same)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    long = ends - starts + period >= least
    return [(int(s), int(e - s + period), period) for s, e in zip(starts[long], ends[long])]


def _seeded_runs(words: np.ndarray, hashes: np.ndarray, places: np.ndarray, scale: int, least) -> list[Run]:
    """Stretches with periods over ``scale / 2`` and up to ``scale``, from repeated minimizers."""
    chosen = _minimizers(hashes, scale // 2)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    equal = hashes[chosen[1:]] == hashes[chosen[:-1]]
    first = places[chosen[:-1][equal]]
    apart = places[chosen[1:][equal]] - first
    wanted = (apart > scale // 2) & (apart <= scale)
    first, apart = first[wanted], apart[wanted]
    found: list[Run] = []
    end, last = -1, 0
    for k in np.lexsort((first, apart)).tolist():
        at, period = int(first[k]), int(apart[k])
        if period == last and at < end:
            continue  # in a stretch that an earlier seed has shown
        back = _agreeing(words, at - 1, at - 1 + period, -1) if at else 0
        length = back + _agreeing(words, at, at + period, 1) + period
        end, last = at - back + length - period, period
        if length >= least(period):
            found.append((at - back, length, period))
    return found


def find_runs(words: np.ndarray, starts: np.ndarray, least_length: int = 6, least_repeats: int = 4) -> list[Run]:
    """All runs in texts whose words stand in one array, ordered by start and then period.

    ``starts`` says where the texts start; before each stands one number that is
    nowhere else.  A run has a smallest period and at least ``least_length`` words and
    ``least_repeats`` periods (3 or more), and no word beside it continues the period.
    """
    least = lambda period: max(least_length, least_repeats * period)
    found = [r for q in range(1, SHORTEST_SEEDED + 1) for r in _short_runs(words, q, least(q))]
    sizes = np.diff(np.append(starts, len(words) + 1)) - 1
    hashes, places = _mixed(words.astype(np.uint64)), np.arange(len(words))
    scale = 1
    while True:
        # Hashes of twice as many words, where as many follow each other.
        follow = places[scale:] - places[:-scale] == scale if len(places) > scale else np.zeros(0, bool)
        hashes = _mixed(hashes[:-scale] * np.uint64(3) + _mixed(hashes[scale:]))[follow]
        places, scale = places[: len(follow)][follow], 2 * scale
        # Only texts that can hold the shortest run of this scale go on.
        fits = sizes >= least(scale // 2 + 1)
        if scale > SHORTEST_SEEDED:
            if not fits.any():
                break
            found += _seeded_runs(words, hashes, places, scale, least)
        if not fits.all():
            keep = fits[np.searchsorted(starts, places, side="right") - 1]
            hashes, places = hashes[keep], places[keep]
    return sorted(r for r in set(found) if _is_smallest(words, r[0], r[2]))


def _numbered(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, with a number of its own before each text, and the texts' starts."""
    flat = lists.flatten()
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    words = np.empty(len(codes) + len(sizes), np.int64)
    own = starts - 1
    taken = np.ones(len(words), bool)
    taken[own] = False
    words[taken] = codes
    words[own] = len(codes) + np.arange(len(own))
    return words, starts


def _split(texts: pa.Array) -> pa.ListArray:
    """Words of each text, split at ASCII white space; none for a null text."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat, sizes = words.flatten(), pc.list_value_length(words).to_numpy(zero_copy_only=False)
    # White space at either end of a text leaves an empty word there.
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full)])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeListArray.from_arrays(pa.array(before[ends], pa.int64()), flat.filter(pa.array(full)))


def with_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs``, ``strongest``, ``collapsed`` for every row.

    ``runs`` lists start, length and period of each run, in words; ``strongest`` is the run
    with the most repeats (of equals the first, then that with the shorter period), or
    null.  ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces.  Null and blank texts have no words and no runs.
    Repeated rows stay, other columns are left out, and an empty table gives an empty one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            lists = _split(batch.column("text"))
            words, starts = _numbered(lists)
            per_text: list[list[dict]] = [[] for _ in range(len(starts))]
            kept = np.ones(len(words), bool)
            kept[starts - 1] = False
            for start, length, period in find_runs(words, starts, least_length, least_repeats):
                text = int(np.searchsorted(starts, start, side="right")) - 1
                per_text[text].append({"start": start - int(starts[text]), "length": length, "period": period})
                kept[start + period : start + length] = False
            repeats = lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"])
            stays = np.delete(kept, starts - 1)
            before = np.concatenate([[0], np.cumsum(stays)])
            left = pa.LargeListArray.from_arrays(
                pa.array(before[lists.offsets.to_numpy()], pa.int64()), lists.flatten().filter(pa.array(stays))
            )
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pc.list_value_length(lists).cast(pa.int64()),
                    "runs": pa.array(per_text, pa.list_(run)),
                    "strongest": pa.array([min(r, key=repeats) if r else None for r in per_text], run),
                    "collapsed": pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id long, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string"
    )
