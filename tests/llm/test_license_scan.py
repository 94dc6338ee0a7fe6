"""Licence detections in made-up texts."""

from __future__ import annotations

import re

from tidemass.llm import license_scan

DOCS = "doc_id long, text string, label string, n_words string"
EXPECTED = {
    None: "",
    "": "",
    "...": "",
    "The mit and the cat sat on a licence-free mat, accepted by all.": "",
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public License v2.1 or later": "gpl,lgpl-2.1-or-later",
    "Shared as CC BY-NC-SA 4.0, see below": "cc-by,cc-by-nc-sa-4.0",
    "https://creativecommons.org/licenses/by/4.0/": "cc-by-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Copyright (c) 2019 Nobody. ALL RIGHTS\nRESERVED.": "copyright,reserved",
    "Apache License 2.0 or MIT license": "apache-2.0,mit",
    "Tous droits réservés. Alle Rechte vorbehalten.": "all-rights-reserved",
}


def test_labels(spark):
    rows = [(i, text, "x", "x") for i, text in enumerate(EXPECTED)]
    found = {row.doc_id: row.labels for row in license_scan.label_summary(license_scan.scan_licenses(spark.createDataFrame(rows, DOCS))).collect()}
    assert found == dict(enumerate(EXPECTED.values()))


def test_fixed_phrases_at_every_place(spark):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    texts = ["cc by cc-by CC\nBY cc", "word " * 50_000 + "all rights reserved " * 2000, "gnu general public license general public", "ccby all rights reserved0", "é cc by é"]
    texts += texts[:1]
    rows = license_scan.label_summary(license_scan.scan_licenses(spark.createDataFrame([(1, text, "x", "x") for text in texts], DOCS))).collect()
    expected = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        joined = {phrase: phrase.split() for phrase in phrases}
        places = [(i, phrases[phrase]) for phrase, own in joined.items() for i in range(len(words)) if words[i : i + len(own)] == own]
        starts = [i for i, _ in places]
        expected.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    order = lambda x: (x[0], x[1])
    assert sorted(((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows), key=order) == sorted(expected, key=order)


def test_surer_and_longer_matches_win():
    rules = license_scan.signatures()
    sure, weak = (next(i for i, rule in enumerate(rules) if rule.level == level) for level in (0, 2))
    assert license_scan.uncovered([(0, 9, sure), (2, 5, weak), (2, 9, weak), (8, 12, weak)]) == [(0, 9, sure), (8, 12, weak)]
    assert license_scan.uncovered([(0, 9, weak), (2, 5, sure)]) == [(0, 9, weak), (2, 5, sure)]
    assert license_scan.uncovered([(0, 3, weak + 1), (0, 3, weak)]) == [(0, 3, weak)]


def test_every_signature_can_be_reached():
    """A text that a signature matches must hold one of its keywords."""
    for rule in license_scan.signatures():
        plain = [re.sub(r"\[(\w+)\]", lambda x, i=i: x[1][i % len(x[1])], rule.pattern.pattern) for i in (0, 1)]
        assert any(word in text for word in rule.keywords for text in plain), rule


def test_no_documents(spark):
    assert license_scan.label_summary(license_scan.scan_licenses(spark.createDataFrame([], DOCS))).count() == 0
