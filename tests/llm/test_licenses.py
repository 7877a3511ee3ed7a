"""Licence scans against a direct search: every rule on every text, and every pair of detections compared."""

from __future__ import annotations

import random
import re

from keyfold.llm import licenses

# Statements made up for the test, in the usual words of such notices.
STATEMENTS = {
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "The Software shall be used for Good, not Evil.": "json",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "To the extent possible under law, Jo Doe has waived all copyright": "cc0-1.0",
    "Licensed under the Zope Public License, Version 2.1": "zpl",
    "Unauthorized copying of this file, via any medium is strictly prohibited": "proprietary",
    "released under the Universal Permissive License": "upl-1.0",
    "SPDX-License-Identifier: MIT License": "mit",
}
PATTERNS = [
    (kind, label, re.compile(f"(?<= ){before}{name}(?= )"))
    for kind, (_, before, _) in enumerate(licenses.KINDS)
    for label, _, name in (licenses.LICENSES if before else licenses.LICENSES + licenses.WORDINGS)
]


def searched(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    base = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()]
    padded = f" {' '.join(words)} "
    found = sorted(
        (m.start(), -m.end(), kind, label) for kind, label, pattern in PATTERNS for m in pattern.finditer(padded)
    )
    names = [one for one in found if one[3] != licenses.RESERVED]
    kept = [one for i, one in enumerate(found) if one in names and not any(o[2] <= one[2] and o[1] <= one[1] for o in found[:i])]
    reserved = any(
        all(start - -end > licenses.NOTICE if place < start else place - -behind > licenses.NOTICE
            for place, end, start, behind in [(n[0], n[1], r[0], r[1]) for n in names])
        for r in found if r[3] == licenses.RESERVED
    )
    labels = {label for _, label in base} | {one[3] for one in kept} | ({licenses.RESERVED} if reserved else set())
    places = [i for i, _ in base]
    return (len(words), len(base), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)))


def test_scan_matches_a_direct_search(spark):
    rng = random.Random(5)
    names = [re.sub(r"\[sc\]", "s", name) for _, _, name in licenses.LICENSES + licenses.WORDINGS]
    plain = [re.sub(r"\([^()]*\)\??|[?\\]|\[[^]]*\]", "", re.sub(r"\([^()]*\)\??", "", name)) for name in names]
    pieces = [*STATEMENTS, *plain, *licenses.BASE_PHRASES, "All rights reserved.", "released under the", "SPDX-License-Identifier:"]
    filler = ["plain words", "ÄPFEL und Öl", "x " * 250, "version 2.0", "MIT", "licence"]
    texts = [None, "", " ", "GPL", *STATEMENTS, *pieces]
    texts += [", ".join(rng.choice(pieces if rng.random() < 0.6 else filler) for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    got = {r.doc_id: tuple(r[c] for c in columns) for r in licenses.scan_licenses(rows).collect()}
    assert {i: (texts[i], row) for i, row in got.items()} == {i: (text, searched(text)) for i, text in enumerate(texts)}


def test_statements_have_their_label():
    for text, label in STATEMENTS.items():
        assert any(found.startswith(label) for found in searched(text)[-1].split(",")), text


def test_no_pattern_is_listed_twice():
    rules = licenses.LICENSES + licenses.WORDINGS
    assert len(rules) == len(set(rules))
