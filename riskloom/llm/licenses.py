"""Licences that texts name, grant or quote, found by ordered signatures."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import small_batches
from riskloom.llm.license_rules import SIGNATURES

#: Phrases that are reported wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_CERTAINTY = 0.5
#: Lower-case ASCII letters, digits and all bytes of other characters make words; the rest parts them.
WORD_BYTES = bytes(ord(chr(byte).lower()) if byte < 128 and chr(byte).isalnum() else byte if byte >= 128 else 32 for byte in range(256))
PLACE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certainty", pa.float64()), ("phrase", pa.bool_())])


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    certainty: float


def whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


@lru_cache(maxsize=4)
def read_rules(signatures: str) -> list[Rule]:
    """Rules in order of priority from the format that riskloom.llm.license_rules describes."""
    rules, certainty = [], 0.0
    for line in filter(None, map(str.strip, signatures.splitlines())):
        if line.startswith("#"):
            certainty = float(line.split()[1])
        else:
            label, keyword, pattern = line.split(" | ", 2)
            rules.append(Rule(label, keyword.encode(), whole_words(pattern), certainty))
    return rules


class _Covered:
    """Intervals kept so far, and whether others lie inside one of them."""

    def __init__(self) -> None:
        self.starts = self.ends = self.reach = np.zeros(0, np.int64)

    def keep_outside(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Add the intervals that no earlier one contains; returns which these are."""
        before = np.searchsorted(self.starts, starts, "right")
        outside = np.concatenate(([-1], self.reach))[before] < ends
        self.starts, self.ends = np.concatenate([self.starts, starts[outside]]), np.concatenate([self.ends, ends[outside]])
        order = np.argsort(self.starts, kind="stable")
        self.starts, self.ends = self.starts[order], self.ends[order]
        self.reach = np.maximum.accumulate(self.ends)
        return outside


class Scanner:
    """Finds phrases and signatures in the words of a text."""

    def __init__(self, signatures: str, phrases: Mapping[str, str]):
        self.rules = read_rules(signatures)
        self.phrases = [Rule(label, phrase.split()[-1].encode(), whole_words(re.escape(phrase).replace("\\ ", " ")), PHRASE_CERTAINTY) for phrase, label in phrases.items()]
        self.keywords = frozenset(rule.keyword for rule in self.rules + self.phrases)

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Number of words, and the places found, in order."""
        words = text.encode().translate(WORD_BYTES).split()
        present = self.keywords.intersection(words)
        if not present:
            return len(words), []
        joined = b" ".join(words)
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        covered, found = _Covered(), []

        def places(rules: Iterable[Rule], phrase: bool) -> None:
            for rule in rules:
                spans = np.array([match.span() for match in rule.pattern.finditer(joined)] if rule.keyword in present else [], np.int64).reshape(-1, 2)
                if len(spans):
                    starts, ends = np.searchsorted(spaces, spans[:, 0]), np.searchsorted(spaces, spans[:, 1]) + 1
                    kept = slice(None) if phrase else covered.keep_outside(starts, ends)
                    found.extend({"label": rule.label, "start": start, "end": end, "certainty": rule.certainty, "phrase": phrase} for start, end in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True))

        places(self.phrases, True)
        places(self.rules, False)
        return len(words), sorted(found, key=lambda place: (place["start"], place["end"], place["label"]))


def find_licenses(docs: DataFrame, signatures: str = SIGNATURES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Licences in every whole text.

    Phrases are reported wherever their words stand next to each other. Signatures are
    tried in order of priority, each only in texts that have its keyword, and one that
    lies inside a place of higher priority is dropped: "MIT License" inside the licence's
    own text, or "GPL" inside "GPL version 3 or later". Places that merely overlap stay.

    docs has doc_id and text; other columns are ignored. Returns per row of docs doc_id,
    n_words and found: an array of label, start and end (words from 0, end exclusive),
    certainty (0 to 1) and phrase (true for a phrase, false for a signature). A null or
    empty text has no words; repeated rows each get their own result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(signatures, phrases)
        for batch in small_batches(batches):
            counts, found = zip(*map(scanner.scan, batch.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(PLACE))], ["doc_id", "n_words", "found"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, "doc_id long, n_words long, found array<struct<label:string,start:bigint,end:bigint,certainty:double,phrase:boolean>>")
