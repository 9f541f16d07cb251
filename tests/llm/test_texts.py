"""Text helpers against the libraries and plain rules they must equal."""

import os
from collections import Counter
from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfflow.llm import bpe, chunks, licenses, simhash

# Made-up texts with words, spaces, line ends, marks, accents and special tokens.
TEXTS = st.lists(
    st.sampled_from(["the", "Thing", " ", "  ", "\n", "\t", "it's", "é", "é", "ΑΣ", "12", "&&&", "▁", "<|endoftext|>", "漢字"])
    | st.text(max_size=5)
).map("".join)


@lru_cache(1)
def library_encoder():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encoder_equals_the_library(text):
    library = library_encoder()
    ids = library.encode(text, add_special_tokens=False).ids
    count, written, decoded = bpe.shared_encoder(bpe.vocabulary()).round_trip(text)
    assert (count, written) == (len(ids), " ".join(map(str, ids)))
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_equal_the_library():
    rng = np.random.default_rng(2)
    letters = "".join(map(chr, rng.integers(97, 123, 5000)))
    for text in (letters, "ab" * 4000, "漢字" * 3000, "the" * 100_000):
        ids = library_encoder().encode(text, add_special_tokens=False).ids
        assert bpe.shared_encoder(bpe.vocabulary()).encode(text) == ids


def test_fingerprint_chunks_survive_an_edit():
    rng = np.random.default_rng(1)
    text = " ".join(str(x) for x in rng.integers(0, 10**6, 2000)).encode()
    edited = text[:5000] + b"something else" + text[5000:]
    one, other = chunks.fingerprint(text), chunks.fingerprint(edited)
    assert chunks.likeness(one, one) == 1.0
    assert chunks.likeness(one, other) > 0.9
    assert chunks.likeness(one, chunks.fingerprint(text[::-1])) < 0.1
    assert chunks.likeness("", "") == 1.0 and chunks.likeness("", one) == 0.0


def test_license_rules():
    scan = licenses.LicenseScanner().scan
    found = scan("Licensed under CC BY-NC 4.0. All rights reserved; all rights, reserved.".encode())
    assert (found["n_base"], found["first_word"], found["last_word"]) == (3, 2, 13 - 3)
    assert found["base_labels"] == "cc-by,reserved" and found["labels"] == "cc-by,cc-by-nc-4.0,reserved"
    assert scan(b"GNU General Public License, version 2 or later")["labels"] == "gpl,gpl-2-or-later"
    assert scan(None)["labels"] == "" and scan(b"")["n_words"] == 0
    assert len(licenses.signature_rules()) > 200


def test_notices_name_their_version():
    scan = licenses.LicenseScanner().scan
    notice = b"the GNU %sGeneral Public License as published by the Free Software Foundation, either version %s of the License, or (at your option) any later version."
    assert scan(notice % (b"", b"3"))["labels"] == "gpl,gpl-3-or-later"
    assert scan(notice % (b"Lesser ", b"2.1"))["labels"] == "gpl,lgpl-2.1-or-later"


def test_versions_joined_to_short_names():
    scan = licenses.LicenseScanner().scan
    names = {
        "GPLv2": "gpl-2",
        "GPLv3 or later": "gpl-3-or-later",
        "LGPLv2.1": "lgpl-2.1",
        "AGPLv3": "agpl-3",
        "AGPLv1": "agpl",
        "Apache License v2.0": "apache-2.0",
        "FreeBSD License": "bsd-2-clause",
        "runs on FreeBSD": "",
    }
    assert {name: scan(name.encode())["labels"] for name in names} == names


@settings(max_examples=20, deadline=None)
@given(st.data())
def test_texts_that_match_a_rule_hold_its_keyword(data):
    for rule in licenses.signature_rules():
        pattern = rule.pattern.pattern.removeprefix(b"(?<= )").removesuffix(b"(?= )")
        assert rule.keyword in b" " + data.draw(st.from_regex(pattern, fullmatch=True)) + b" "


def test_overlapping_detections_equal_a_check_of_all_pairs():
    scanner = licenses.LicenseScanner()
    rng = np.random.default_rng(4)
    some = ["gnu", "lesser", "general", "public", "license", "version", "2", "or", "later", "cc", "by", "sa", "4", "0", "mit", "apache"]
    words = (" " + " ".join(rng.choice(some, 30_000)) + " gnu general public license version 2 or later ").encode()
    found = [
        (m.start(), m.end(), rule) for rules in scanner.rules.values() for rule in rules for m in rule.pattern.finditer(words)
    ]
    held = lambda d, by: by[0] <= d[0] and d[1] <= by[1] and (by[2].priority, by[0] - by[1]) < (d[2].priority, d[0] - d[1])
    # Only detections that start close by can hold one another.
    near: dict[int, list] = {}
    for d in found:
        for block in {d[0] // 100, d[1] // 100}:
            near.setdefault(block, []).append(d)
    # A dropped detection lies inside one that is kept, so any holder will do.
    want = {d[:2] for d in found if not any(held(d, by) for by in near[d[0] // 100])}
    assert {d[:2] for d in scanner.detections(words)} == want


def test_thresholds_keep_every_close_pair():
    cost, thresholds = simhash.allocate_thresholds([[0, 5, 50, 500], [0, 1, 2, 3], [0, 5, 50, 500]], 2)
    assert sum(thresholds) == 0 and thresholds == [-1, 2, -1] or Counter(thresholds)[-1] >= 1
    assert cost <= 11
