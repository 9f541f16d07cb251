"""License scans with ordered signature rules.

A text becomes its words: lower case, without punctuation.  Rules are regular
expressions over those words, in order of priority; a rule runs only on texts that
hold its keyword.  Where detections overlap, one that lies inside another of the
same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfflow.llm.storage import in_pieces, utf8

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)

# Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, keyword that a text must hold, pattern over its words; the most specific first.
SINGLE_RULES = [
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e (?:version |v ?)?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2(?: 0)?(?: licen[sc]e)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e (?:version |v ?)?1 1"),
    ("apache-1.0", "apache", r"apache (?:software )?licen[sc]e (?:version |v ?)?1 0"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e"),
    ("mit", "mit", r"(?:the )?mit licen[sc]e"),
    ("mit", "mit", r"licen[sc]e mit"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-0", "mit", r"mit (?:no attribution|0)(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?"),
    # The bare name is an operating system.
    ("bsd-2-clause", "freebsd", r"freebsd(?: style)? licen[sc]e"),
    ("bsd-2-clause", "freebsd", r"licen[sc]ed? (?:under )?(?:the )?freebsd"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?"),
    ("0bsd", "0bsd", r"0bsd(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost-1.0", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("wtfpl", "fuck", r"do what the fuck you want to public licen[sc]e"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "domain", r"(?:in|into|to) the public domain"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("python-2.0", "python", r"python software foundation licen[sc]e(?: version 2)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: version)?(?: 3 01)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: 1 1)?"),
    ("ofl-1.1", "font", r"sil open font licen[sc]e(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("spdx", "spdx", r"spdx licen[sc]e identifier [^ ]+"),
    ("copyright", "copyright", r"copyright (?:c |© )?(?:19|20)\d\d"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("no-redistribution", "reproduced", r"may not be reproduced(?: distributed)?"),
    ("permission-needed", "permission", r"without (?:the )?(?:prior )?(?:express )?written permission"),
]

# What the licenses' own notices and headers say; they win over the names inside them.
NOTICES = [
    (f"{label}-{number}{suffix}", "published", rf"{name} as published by the free software foundation {words}")
    for label, name, versions in [
        ("agpl", "(?:gnu )?affero general public license", ["3"]),
        ("lgpl", "(?:gnu )?(?:lesser|library) general public license", ["2.1", "2", "3"]),
        ("gpl", "(?:gnu )?general public license", ["1", "2", "3"]),
    ]
    for number in versions
    for suffix, words in [
        ("-or-later", f"either version {number.replace('.', ' ')} of the license or at your option any later version"),
        ("-only", f"version {number.replace('.', ' ')}(?: of the license)?(?! of| or| 1)"),
    ]
] + [
    ("apache-2.0", "apache", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "eclipse", r"made available under the terms of the eclipse public license (?:v )?2 0"),
    ("boost-1.0", "boost", r"distributed under the boost software license version 1 0"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
]

# Families whose rules differ only in name, versions and terms: label, keyword, names, versions.
VERSIONED = [
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ["3"]),
    ("agpl", "agpl", "(?:gnu )?agpl", ["3"]),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e", ["2 1", "3"]),
    ("lgpl", "library", "(?:gnu )?library general public licen[sc]e", ["2"]),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ["2 1", "2", "3"]),
    ("gpl", "general", "(?:gnu )?general public licen[sc]e", ["1", "2", "3"]),
    ("gpl", "gpl", "(?:gnu )?gpl", ["1", "2", "3"]),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e", ["1 1", "1 2", "1 3"]),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", "eclipse public licen[sc]e", ["1 0", "2 0"]),
    ("cddl", "distribution", "common development and distribution licen[sc]e", ["1 0", "1 1"]),
    ("cpl", "common", "common public licen[sc]e", ["1 0"]),
    ("eupl", "european", "european union public licen[sc]e", ["1 0", "1 1", "1 2"]),
    ("artistic", "artistic", "artistic licen[sc]e", ["1 0", "2 0"]),
    ("afl", "academic", "academic free licen[sc]e", ["2 1", "3 0"]),
    ("osl", "open", "open software licen[sc]e", ["1 0", "2 0", "2 1", "3 0"]),
    ("ecl", "educational", "educational community licen[sc]e", ["1 0", "2 0"]),
    ("lppl", "latex", "latex project public licen[sc]e", ["1 0", "1 2", "1 3"]),
    ("cecill", "cecill", "cecill(?: licen[sc]e)?", ["1 0", "2 0", "2 1"]),
]
TERMS = {"-or-later": " or (?:any |at your option any )?(?:later|newer)(?: version)?", "-only": " only", "": ""}

# Creative Commons terms by short name, with the words of their long names.
CREATIVE_COMMONS = {
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": "attribution non ?commercial",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by": "attribution",
}
CREATIVE_COMMONS_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]


@dataclass(frozen=True)
class Rule:
    """A signature; rules with a lower ``priority`` number win."""

    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]


def signature_rules() -> list[Rule]:
    """All rules in order: versions with terms before plain versions before bare names."""
    made: list[tuple[str, str, str]] = []
    for label, keyword, name, versions in VERSIONED:
        for version in versions:
            for suffix, words in TERMS.items():
                number = version.replace(" ", ".")
                zero = "" if " " in version else "(?: 0)?"
                made.append((f"{label}-{number}{suffix}", keyword, f"{name} ?(?:version |v )?v?{version}{zero}{words}"))
        # Other versions, joined to the name as in GPLv2, still name the family.
        made.append((label, keyword, rf"{name}(?:v?\d+)?"))
    for short, long in CREATIVE_COMMONS.items():
        code = short.replace("-", " ")
        for version in [*CREATIVE_COMMONS_VERSIONS, ""]:
            label = f"cc-{short}" + f"-{version.replace(' ', '.')}" * bool(version)
            end = f" {version}" * bool(version)
            made.append((label, "cc", f"cc {code}{end}"))
            made.append((label, "creativecommons", f"creativecommons org licenses {code}{end}"))
            made.append((label, "commons", f"creative commons {long}(?: licen[sc]e)?{end}(?: international| unported)?"))
    return [
        Rule(priority, label, b" " + keyword.encode(), re.compile(f"(?<= )(?:{pattern})(?= )".encode()))
        for priority, (label, keyword, pattern) in enumerate([*NOTICES, *made, *SINGLE_RULES])
    ]


class LicenseScanner:
    """Finds base phrases and rule detections in one text."""

    def __init__(self) -> None:
        rules = sorted(signature_rules(), key=lambda r: (r.keyword, r.priority))
        self.rules = {keyword: list(own) for keyword, own in groupby(rules, key=lambda r: r.keyword)}
        self.phrases = {f" {phrase} ".encode(): label for phrase, label in PHRASES.items()}

    def detections(self, words: bytes) -> list[tuple[int, int, Rule]]:
        """Start, end and rule of every detection that no other one of its or a higher priority holds."""
        found = [
            (match.start(), match.end(), rule)
            for keyword, rules in self.rules.items()
            if keyword in words
            for rule in rules
            for match in rule.pattern.finditer(words)
        ]
        found.sort(key=lambda d: (d[2].priority, d[0] - d[1], d[0]))
        kept: list[tuple[int, int, Rule]] = []
        # The outermost intervals so far; both their starts and their ends rise.
        starts: list[int] = []
        ends: list[int] = []
        for start, end, rule in found:
            before = bisect_right(starts, start)
            if not before or ends[before - 1] < end:
                kept.append((start, end, rule))
                inside = slice(bisect_left(starts, start), bisect_right(ends, end))
                starts[inside], ends[inside] = [start], [end]
        return sorted(kept, key=lambda d: d[0])

    def scan(self, text: bytes | None) -> dict:
        """Number of words, places of the base phrases, labels, and a score.

        The score is the share of the scan's evidence that names a certain licence:
        0 without any label, 1 if every label comes from a rule or phrase that agrees
        with all others on the family, less the more families the text names.
        """
        split = (text or b"").translate(TO_WORDS).split()
        words = b" " + b" ".join(split) + b" "
        places, base = [], set()
        for phrase, label in self.phrases.items():
            word, last, at = 0, 0, words.find(phrase)
            while at >= 0:
                word += words.count(b" ", last, at)
                places.append(word)
                base.add(label)
                last, at = at, words.find(phrase, at + 1)
        labels = base | {rule.label for _, _, rule in self.detections(words)}
        families = {label.split("-")[0] for label in labels - {"reserved", "copyright", "spdx"}}
        return {
            "n_words": len(split),
            "n_base": len(places),
            "first_word": min(places, default=None),
            "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "score": 1.0 / max(1, len(families)) if labels else 0.0,
        }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what ``LicenseScanner.scan`` finds in every whole text; null counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        schema = pa.schema(
            [(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")]
            + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
        )
        for batch in in_pieces(batches):
            found = pa.RecordBatch.from_pylist([scanner.scan(t) for t in utf8(batch.column("text"))], schema=schema)
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | {c: found.column(c) for c in schema.names})

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
