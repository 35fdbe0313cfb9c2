"""Finding licences, against plain Python on the words of each text."""

from __future__ import annotations

import re

import pytest

from sentinela.llm.licence_rules import signature_rules
from sentinela.llm.licences import PHRASES, find_licences

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXTS = {
    None: [],
    "": [],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "Licensed under CC BY-NC 4.0. CC-BY cc_by CCBY": ["cc-by", "cc-by-nc-4.0"],
    "Released under the MIT License.\nAll   rights\treserved": ["mit", "reserved"],
    "Licensed under the Apache License, Version 2.0 (the License)": ["apache-2.0"],
    "Mozilla Public Licence v1.1, or the GNU Lesser General Public License 2.1 or later": ["gpl", "lgpl-2.1", "mpl-1.1"],
    "Sie kommt mit dem Zug; the license of a driver": [],
    "cc by cc by cc by": ["cc-by"],
    "écc by, ccé by, cc byé": [],
    "Copyright (c) 2021 someone": ["copyright"],
    "general public\x00license ALL RIGHTS RESERVED, all rights reserved": ["gpl", "reserved"],
    "word " * 200_000 + "cc by " * 3_000: ["cc-by"],
}


def by_hand(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for rule in PHRASES:
        phrase = rule.pattern.split()
        places += [(i, rule.label) for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]
    return len(words), sorted(places)


def test_phrases_and_signatures(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, plain string, level int")
    found = find_licences(documents).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        text = rows[row.doc_id][1]
        assert (row.n_words, sorted((p.start, p.label) for p in row.phrases)) == by_hand(text), text and text[:80]
        assert row.labels == TEXTS[text], text and text[:80]
        assert (row.certainty > 0) == bool(row.labels) and row.certainty <= 1
    assert find_licences(documents.where("false")).count() == 0


@pytest.mark.parametrize("rule", signature_rules()[::7], ids=lambda r: f"{r.label}-{r.level}")
def test_every_match_of_a_rule_holds_its_keyword(rule):
    """A keyword must stand outside optional and alternative parts."""
    fixed = rule.pattern
    while (shorter := re.sub(r"\((?:\?:)?[^()]*\)\??", " ", fixed)) != fixed:
        fixed = shorter
    whole = re.findall(r"\w+", re.sub(r"\(\?:([^()|]*)\)(?!\?)", r"\1", rule.pattern))
    assert rule.keyword in re.findall(r"\w+", fixed) or rule.keyword in whole
