import random
import re

import pytest

from riskloom.llm import jobs, licenses
from riskloom.llm.license_rules import SIGNATURES

RULES = licenses.read_rules(SIGNATURES)
EXAMPLES = {
    "Licensed under the Apache License, Version 2.0 (the \"License\");": {"apache-2.0"},
    "// SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2.0-or-later"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0", "gpl"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0", "cc-by"},
    "https://creativecommons.org/licenses/by-sa/3.0/": {"cc-by-sa-3.0"},
    "Released under the MIT License.": {"mit"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
    "a 3-Clause BSD licence and LGPLv3": {"bsd-3-clause", "lgpl-3.0"},
    "All rights reserved.": {"reserved"},
    "The summit license plate is in the gnu's apache helicopter.": set(),
}


@pytest.mark.parametrize("text", EXAMPLES)
def test_labels_of_common_notices(text):
    assert {place["label"] for place in licenses.Scanner(SIGNATURES, licenses.PHRASES).scan(text)[1]} == EXAMPLES[text]


def test_every_signature_has_its_keyword_in_every_match():
    assert len(RULES) > 200
    for line in SIGNATURES.splitlines():
        if " | " in line:
            _, keyword, pattern = line.split(" | ", 2)
            without = re.sub(r"\((?:[^()]|\([^()]*\))*\)(?:[?*]|\{[0-9,]+\})?", "", pattern)
            assert all(keyword in branch.split() for branch in without.split("|")), line


def brute_force(text):
    """Every rule on every text; a place goes if any rule before its own has a place around it."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    joined = " ".join(words)
    phrases = [(label, i, i + len(phrase.split())) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = []
    for rank, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern.pattern.decode(), joined):
            places.append((rank, rule.label, joined.count(" ", 0, match.start()), joined.count(" ", 0, match.end()) + 1))
    kept = [(label, start, end) for rank, label, start, end in places if not any(other < rank and first <= start and end <= last for other, _, first, last in places)]
    return len(words), phrases, kept


def test_a_table_of_texts_equals_brute_force(spark, tmp_path):
    draw = random.Random(2)
    parts = [*EXAMPLES, "cc by", "CC BY CC-BY-SA 4.0", "gpl", "GNU", "general public license", "version 3", "or later", "all", "rights", "Reserved", "é", "mit license", "\x00", "…", "K", "the public domain"]
    texts = [None, "", " \n", "gpl " * 50_000] + [" ".join(draw.choices(parts, k=draw.randint(1, 8))) for _ in range(400)]
    spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)] + [(5, texts[5], "")], "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + 1 and rows[5] == rows[6]
    assert (rows[3].n_words, rows[3].n_base, rows[3].labels) == (50_000, 0, "gpl")
    for row in rows:
        if row.doc_id == 3:
            continue
        n_words, phrases, kept = brute_force(texts[row.doc_id] or "")
        starts = [start for _, start, _ in phrases]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n_words, len(phrases), min(starts, default=None), max(starts, default=None)), texts[row.doc_id]
        assert row.base_labels == ",".join(sorted({label for label, *_ in phrases}))
        assert row.labels == ",".join(sorted({label for label, *_ in phrases + kept}))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_an_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
