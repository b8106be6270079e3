"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut a text at every space that stands alone, so texts are aligned piece by
piece, and each distinct piece once per Python worker. All figures of a text are sums over
its pieces.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.batches import small_batches
from riskloom.llm.perfect_hash import PerfectHash
from riskloom.llm.storage import store
from riskloom.llm.tokens import BYTE_LETTERS, DOUBLE_BLANK

LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
#: A piece that can be encoded together with others, and how many are.
WORD = re.compile(r"[ \n]?\S{1,200}")
TOGETHER = 200
#: How byte-level tokenizers split a text before merging.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces remembered per Python worker, about 300 bytes each.
PIECES = 400_000
#: Id pairs in one table of counts, which takes about 100 MB in a worker.
PAIRS = 1 << 22
#: Counts that travel together, and the vectors that the first of two sums takes from all tasks.
CHUNK = 8192
BRANCHES = 32


class Aligned(NamedTuple):
    """Pieces of text under both tokenizers. Those whose tokens do not spell them byte by byte have none.

    figures has a row per piece: whether its bytes differ, tokens of both sides, groups and
    links. pairs holds the linked id pairs of all pieces, one after another.
    """

    pieces: list[str]
    figures: np.ndarray
    pairs: np.ndarray
    groups: list[str]


def cut(text: str) -> list[str]:
    """Pieces of a space and the text that both tokenizers encode independently of each other.

    Mostly words, written without the space before them or with the line end before them.
    """
    whole = " " + text
    return LONE_SPACE.split(whole) if DOUBLE_BLANK.search(whole) else text.replace("\n", " \n").split(" ")


def spelling(piece: str) -> str:
    """The text that a piece stands for."""
    return piece if piece.startswith((" ", "\n")) else " " + piece


def ends_of(lengths: np.ndarray, size: int) -> np.ndarray:
    """Marks the bytes after which a token ends."""
    marks = np.zeros(size + 1, bool)
    marks[lengths.cumsum()] = True
    return marks


class Aligner:
    """A byte-level BPE file and a sentencepiece model with byte fallback.

    A line end between two words is a token of its own on both sides, so words are encoded
    many at a time with line ends between them.
    """

    def __init__(self, first: str, second: str):
        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True  # their strings in a text are then ordinary text
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        tokens = {bytes(map(letters.__getitem__, token)): number for token, number in self.first.get_vocab(with_added_tokens=False).items() if letters.keys() >= set(token)}
        settings = json.loads(Path(first).read_text())
        merged = ["".join(merge if isinstance(merge, list) else merge.split(" ")) for merge in settings["model"]["merges"]]
        if settings["pre_tokenizer"]["type"] != "ByteLevel" or [tokens[bytes(map(letters.__getitem__, token))] for token in merged] != list(range(256, 256 + len(merged))):
            raise ValueError(f"{first} is not a byte-level BPE tokenizer with its ids in order of merging")
        self.words = tiktoken.Encoding(first, pat_str=SPLITS, mergeable_ranks=tokens, special_tokens={})
        names = [self.second.id_to_piece(number) for number in range(self.second.get_piece_size())]
        if any("\u2581" in name.lstrip("\u2581") or "\n" in name for name in names):
            raise ValueError(f"{second} has pieces that reach over a space or line end")
        self.first_bytes = [b""] * (1 + max(tokens.values()))
        for token, number in tokens.items():
            self.first_bytes[number] = token
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(number) else name.replace("\u2581", " ").encode() for number, name in enumerate(names)]
        self.lengths = [np.array(list(map(len, side)), np.int64) for side in (self.first_bytes, self.second_bytes)]
        numbers = range(max(len(self.first_bytes), len(self.second_bytes)))
        self.written = {sign: np.array([f"{number}{sign}" for number in numbers], object) for sign in ",|;"}
        self.line_end = self.words.encode_ordinary("\n"), self.second.encode("\n")[1:]

    def _spelt(self, text: str, first: list[int], second: list[int]) -> bool:
        return b"".join([self.first_bytes[number] for number in first]) == b"".join([self.second_bytes[number] for number in second]) == text.encode()

    def _encode(self, pieces: list[str]) -> tuple[list[str], list[bool], list[int], list[int]]:
        """Both encodings of all pieces with a line end before each: the pieces in that order, whether their bytes differ, and the ids."""
        words, others, ordered, first, second = [], [], [], [], []
        for piece in pieces:
            (words if WORD.fullmatch(piece) else others).append(piece)
        for at in range(0, len(words), TOGETHER):
            part = words[at : at + TOGETHER]
            text = "\n" + "\n".join(map(spelling, part))
            left, right = self.words.encode_ordinary(text), self.second.encode(text)[1:]
            if self._spelt(text, left, right):
                ordered += part
                first += left
                second += right
            else:
                others += part
        differ = [False] * len(ordered)
        for piece in others:
            text = spelling(piece)
            left, right = self.first.encode(text, add_special_tokens=False).ids, self.second.encode("\n" + text)[2:]
            differ.append(not self._spelt(text, left, right))
            for ids, start, found in ((first, self.line_end[0], left), (second, self.line_end[1], right)):
                ids += start if differ[-1] else start + found
        return ordered + others, differ, first, second

    def align(self, pieces: list[str], spell: bool = False) -> Aligned:
        """Align many pieces at once; groups are written out only if asked for."""
        pieces, differ, *ids = self._encode(pieces)
        left, right = (np.array(side, np.int64) for side in ids)
        stops = np.array([1 if other else 1 + len(spelling(piece).encode()) for piece, other in zip(pieces, differ, strict=True)], np.int64).cumsum()
        size = int(stops[-1])
        left_ends, right_ends = ends_of(self.lengths[0][left], size), ends_of(self.lengths[1][right], size)
        ends = np.flatnonzero(left_ends | right_ends)  # at each of them ends one pair of overlapping tokens
        at, to = left_ends.cumsum()[ends - 1], right_ends.cumsum()[ends - 1]
        piece = np.searchsorted(stops, ends)
        own = ends != np.concatenate(([0], stops))[piece] + 1  # not the line end before the piece
        closing = left_ends[ends] & right_ends[ends]
        counts = [np.bincount(part, minlength=len(pieces)) for part in (np.searchsorted(stops, np.flatnonzero(left_ends)), np.searchsorted(stops, np.flatnonzero(right_ends)), piece[closing & own], piece[own])]
        figures = np.column_stack([differ, counts[0] - 1, counts[1] - 1, *counts[2:]])
        groups = self._groups(left, right, at[closing] + 1, to[closing] + 1, counts[0] + counts[1]) if spell else []
        return Aligned(pieces, figures, (left[at] << 32 | right[to])[own], groups)

    def _groups(self, left: np.ndarray, right: np.ndarray, left_stops: np.ndarray, right_stops: np.ndarray, tokens: np.ndarray) -> list[str]:
        """The groups of every piece written out. Groups end at the stops; tokens counts those of both sides for each piece.

        Every id with the sign behind it is put in its place among those of all pieces, first
        side before second within a group; then each piece joins its own.
        """
        out = np.empty(len(left) + len(right), object)
        places = np.arange(len(left)), np.arange(len(right))
        group = np.searchsorted(left_stops, places[0], "right"), np.searchsorted(right_stops, places[1], "right")
        last = places[0] + 1 == left_stops[group[0]], places[1] + 1 == right_stops[group[1]]
        out[places[0] + np.concatenate(([0], right_stops))[group[0]]] = np.where(last[0], self.written["|"][left], self.written[","][left])
        out[places[1] + left_stops[group[1]]] = np.where(last[1], self.written[";"][right], self.written[","][right])
        parts, ends = out.tolist(), tokens.cumsum().tolist()
        return ["".join(parts[start + 2 : end])[:-1] for start, end in pairwise([0, *ends])]  # without the line end before the piece


def linked_pairs(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Pairs of overlapping tokens and how often they are linked (pair, links), several rows a pair."""

    def counted(found: list[Aligned], times: list[int]) -> pa.RecordBatch:
        """Add up the pairs of all pieces, each as often as its piece occurred."""
        sizes = np.concatenate([np.zeros(0, np.int64), *[part.figures[:, -1] for part in found]])
        pairs, place = np.unique(np.concatenate([np.zeros(0, np.int64), *[part.pairs for part in found]]), return_inverse=True)
        links = np.zeros(len(pairs), np.int64)
        np.add.at(links, place, np.repeat(np.array(times, np.int64), sizes))
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, times, found, differ = Aligner(first, second), Counter(), [], set()
        for batch in small_batches(batches):
            texts = [cut(text) for text in batch.column(0).to_pylist()]
            if new := list(set().union(*texts) - times.keys()):
                found.append(aligner.align(new))
                times.update(dict.fromkeys(found[-1].pieces, 0))
                differ.update(found[-1].pieces[row] for row in np.flatnonzero(found[-1].figures[:, 0]))
            for pieces in texts:
                if differ.isdisjoint(pieces):
                    times.update(pieces)
            if len(times) > PIECES:
                yield counted(found, list(times.values()))
                times, found, differ = Counter(), [], set()
        yield counted(found, list(times.values()))

    return docs.where("text <> ''").select("text").mapInArrow(count, "pair long, links long")


class PairCounts:
    """Corpus-wide counts of id pairs, found by perfect hash and verified by the stored pair."""

    def __init__(self, places: PerfectHash, pairs: np.ndarray, counts: np.ndarray):
        self.places, self.counts, self.pairs = places, counts, np.empty_like(pairs)
        self.pairs[places.numbers(pairs)] = pairs
        second = self.pairs & 0xFFFFFFFF
        highest = np.zeros(second.max(initial=0) + 1, np.int64)
        np.maximum.at(highest, second, counts)
        self.best = counts == highest[second]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of every pair, and whether it is the highest of its second id; 0 and False for other pairs."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        places = self.places.numbers(pairs)
        known = self.pairs[places] == pairs
        return np.where(known, self.counts[places], 0), known & self.best[places]


def count_pairs(linked: DataFrame) -> PairCounts:
    """Sum the links of each pair: every task fills one dense vector, and these are added up in two steps."""
    context = linked.sparkSession.sparkContext
    pairs = linked.select("pair").distinct().toArrow()["pair"].to_numpy()
    places = PerfectHash(pairs)
    shared = context.broadcast(places)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-shared.value.size // CHUNK) * CHUNK, np.int64)
        for batch in batches:
            np.add.at(total, shared.value.numbers(batch.column("pair").to_numpy()), batch.column("links").to_numpy())
        branch = TaskContext.get().partitionId() % BRANCHES
        for number, part in enumerate(total.reshape(-1, CHUNK)):
            if part.any():
                yield pa.RecordBatch.from_pylist([{"chunk": number, "branch": branch, "links": part.tobytes()}])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first = np.zeros(CHUNK, np.int64), None
        for batch in rows:
            first = first or batch.slice(0, 1)
            for part in batch.column("links"):
                total += np.frombuffer(part.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([first["chunk"], first["branch"], pa.array([total.tobytes()])], ["chunk", "branch", "links"])

    schema = "chunk long, branch long, links binary"
    vectors = linked.mapInArrow(fill, schema)
    for step in (["chunk", "branch"], ["chunk"]):
        vectors = vectors.groupBy(*step).applyInArrow(add, schema)
    counts = np.zeros(-(-places.size // CHUNK) * CHUNK, np.int64)
    for row in vectors.toArrow().to_pylist():
        counts[row["chunk"] * CHUNK :][:CHUNK] = np.frombuffer(row["links"], np.int64)
    return PairCounts(places, pairs, counts[: places.size])


FIGURES = ["n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum"]


def measure(docs: DataFrame, first: str, second: str, counts: PairCounts) -> DataFrame:
    """Align every text again and look its links up. The text gives way to the figures and groups."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    others = [name for name in docs.columns if name != "text"]

    def judged(found: Aligned) -> np.ndarray:
        """The figures of every piece with those of its links' counts."""
        links, best = shared.value.look_up(found.pairs)
        ends = found.figures[:, -1].cumsum()
        sums = [np.concatenate(([0], values.cumsum(dtype=np.int64))) for values in (best, links)]
        return np.column_stack([found.figures, *[total[ends] - total[ends - found.figures[:, -1]] for total in sums]])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, place, figures, groups = Aligner(first, second), {}, np.zeros((0, 1 + len(FIGURES)), np.int64), []
        for batch in small_batches(batches):
            if len(place) > PIECES:
                place, figures, groups = {}, figures[:0], []
            texts = [cut(text) if text else [] for text in batch.column("text").to_pylist()]
            if new := list(set().union(*texts) - place.keys()):
                found = aligner.align(new, spell=True)
                place.update(zip(found.pieces, range(len(place), len(place) + len(new)), strict=True))
                figures = np.concatenate([figures, judged(found)])
                groups += found.groups
            sums, spelt = np.zeros((len(texts), len(FIGURES)), np.int64), []
            for row, pieces in enumerate(texts):
                places = list(map(place.__getitem__, pieces))
                total = figures[places].sum(axis=0)
                if not total[0]:
                    sums[row] = total[1:]
                spelt.append("" if total[0] else ";".join(map(groups.__getitem__, places)))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in others], *map(pa.array, sums.T), pa.array(spelt, pa.string())], [*others, *FIGURES, "groups"])

    kept = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in others)
    return docs.mapInArrow(look_up, kept + ", ".join(f"{name} long" for name in FIGURES) + ", groups string")


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    first is the path of a byte-level BPE file, which reads a space and the text, second
    that of a sentencepiece model, which adds the space itself. Tokens that overlap in
    bytes are linked; where tokens of both end at the same byte, a group ends. The count
    of a pair of ids is the number of its links in all texts.

    docs has doc_id and text; other columns are ignored. Returns per row of docs doc_id,
    n_first and n_second (tokens), n_groups, n_links, n_best (links whose count is the highest
    of their second id, ties included), count_sum (over links) and groups, written as
    `first,first|second;first|second,second`. A text that is null or empty, or that the
    tokens of one side do not spell byte by byte, has no tokens; repeated rows count as
    often as they occur; an empty table gives an empty result.

    The texts are aligned once to count the pairs and again to look the counts up, which
    happens in tables of about PAIRS pairs: once for each, should a corpus have more.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    linked = store(linked_pairs(docs, first, second))
    tables = max(1, -(-linked.select("pair").distinct().count() // PAIRS))
    if tables == 1:
        return measure(docs, first, second, count_pairs(linked))
    table = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), F.lit(tables))  # all pairs of a second id together
    numbered = store(docs.withColumn("row", F.monotonically_increasing_id()))
    parts = [store(measure(numbered, first, second, count_pairs(linked.where(table == number)))) for number in range(tables)]
    sums = reduce(DataFrame.unionByName, [part.select("row", "n_best", "count_sum") for part in parts]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return parts[0].drop("n_best", "count_sum").join(sums, "row").select("doc_id", *FIGURES, "groups")
