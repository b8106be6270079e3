"""Token ids and exact token counts of whole texts for a byte-level BPE vocabulary.

Texts repeat their words, so each distinct piece between two single spaces is
worked out once per Python worker and looked up from then on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import small_batches

#: White space as the tokenizer's split pattern defines it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLANKS = re.compile(f"[{BLANK}]+")
DOUBLE_BLANK = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: A word of Latin letters and the punctuation after it: one split each.
PLAIN_WORD = re.compile("( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+)([.,:;!?|*#$%&]*)")
#: Contractions that are one split when complete and two before that.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
#: Pieces remembered per Python worker, about 200 bytes each.
PIECES = 300_000
#: The same for token counts, which take longer to work out than ids.
COUNTED_PIECES = 1_000_000


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a visible character: itself, or the next one free from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(256 + hidden.index(byte)) if byte in hidden else chr(byte) for byte in range(256)}


BYTE_LETTERS = _byte_letters()


def as_letters(text: str) -> str:
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)


class _Remembered(dict):
    """Results by piece of text, forgotten together when there are too many."""

    def __init__(self, work: Callable[[str], bytes], lead: str = "", most: int = PIECES):
        super().__init__()
        self.work, self.lead, self.most = work, lead, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[piece] = found = self.work(self.lead + piece)
        return found


class Vocabulary:
    """A byte-level BPE tokenizer file with remembered pieces."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(Path(path).read_text())
        if settings["model"]["type"] != "BPE" or (settings.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or settings.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.model = self.tokenizer.model
        self.tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.tokens))
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        self.meets: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, list[tuple[int, str, str]]] = {}
        self.word_steps = _Remembered(self._word_steps, most=COUNTED_PIECES)
        self.first_ids, self.later_ids = _Remembered(self._ids), _Remembered(self._ids, " ")
        self.first_steps, self.later_steps = _Remembered(self._steps), _Remembered(self._steps, " ", COUNTED_PIECES)

    def ids(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit numbers."""
        return self._by_piece(text, self.first_ids, self.later_ids)

    def steps(self, text: str) -> bytes:
        """One signed byte per character: how the token count changes when the text grows by it.

        The sum of the first i steps is the token count of the text's first i characters.
        """
        return self._by_piece(text, self.first_steps, self.later_steps)

    @staticmethod
    def _by_piece(text: str, first: _Remembered, later: _Remembered) -> bytes:
        """Join the results of a text's pieces.

        The tokenizer never joins text across a space or line end that stands alone,
        so a text is cut before each such space and around each such line end.
        """
        lines = [LONE_SPACE.split(text)] if DOUBLE_BLANK.search(text) else [line.split(" ") for line in text.split("\n")]
        return first["\n"].join([first[words[0]] + b"".join(map(later.__getitem__, words[1:])) for words in lines])

    def _splits(self, piece: str) -> list[tuple[str, int]]:
        """The tokenizer's splits of a piece, in byte letters, each with its number of characters."""
        return [(letters, end - start) for letters, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]

    def _split_ids(self, letters: str) -> bytes:
        return np.array([token.id for token in self.model.tokenize(letters)], "<u4").tobytes()

    def _ids(self, piece: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(piece):
            word, tail = plain.groups()
            return self._split_ids(as_letters(word)) + (self._split_ids(tail) if tail else b"")
        if self.special.search(piece):
            return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([self._split_ids(letters) for letters, _ in self._splits(piece)])

    def _meet(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when their text is encoded together."""
        if (known := self.meets.get((left, right))) is None:
            if len(self.meets) >= PIECES:
                self.meets.clear()
            known = self.meets[left, right] = [token.value for token in self.model.tokenize(left + right)] == [left, right]
        return known

    def _parts(self, token: str) -> list[tuple[int, str, str]]:
        """For every prefix of a token: its token count, first and last token."""
        if (known := self.parts.get(token)) is None:
            counts, last, first = [0], [""], [""]
            for end in range(1, len(token) + 1):
                start = self._last_start(token, end, last)
                counts.append(counts[start] + 1)
                last.append(token[start:end])
                first.append(first[start] or token[:end])
            known = self.parts[token] = list(zip(counts, first, last, strict=True))[1:]
        return known

    def _last_start(self, letters: str, end: int, last: list[str]) -> int:
        """Where the last token of a prefix starts: the only token that fits behind the stored encoding of a shorter one."""
        for start in range(max(0, end - self.longest), end):
            if letters[start:end] in self.tokens and (not start or self._meet(last[start], letters[start:end])):
                return start
        raise ValueError(f"no encoding of {letters[:end]!r}")

    def prefix_counts(self, letters: str) -> list[int]:
        """Token count of every prefix of one split, the empty one included.

        An encoding stays valid when its last token is taken off, so each prefix
        extends the stored encoding of a shorter one. Inside a token of the whole
        split, the token's own prefixes usually fit behind the tokens before it.
        """
        counts, last, meets = [0], [""], self.meets
        for token in self.model.tokenize(letters):
            at = len(counts) - 1
            count, before = counts[at], last[at]
            for more, first, final in self._parts(token.value):
                if at and not (meets.get((before, first)) or self._meet(before, first)):
                    start = self._last_start(letters, len(counts), last)
                    more, final = counts[start] + 1 - count, letters[start : len(counts)]
                counts.append(count + more)
                last.append(final)
        return counts

    def _word_steps(self, word: str) -> bytes:
        counts = self.prefix_counts(as_letters(word))
        if len(counts) > len(word) + 1:
            counts = [counts[size] for size in accumulate((len(char.encode()) for char in word), initial=0)]
        return bytes([after - before & 255 for before, after in pairwise(counts)])

    def _plain_counts(self, piece: str) -> list[int]:
        """Token count of every prefix of a piece without special tokens, the empty one included."""
        counts = [0]
        for letters, length in self._splits(piece):
            before, at = counts[-1], len(counts) - 1
            grown = self.prefix_counts(letters)
            if len(letters) == length:
                counts += [before + count for count in grown[1:]]
            else:
                size = 0
                for char in piece[at : at + length]:
                    size += len(char.encode())
                    counts.append(before + grown[size])
            if piece[at : at + length] in LONG_CONTRACTIONS:
                counts[at + 2] = before + 2
        for blank in BLANKS.finditer(piece):
            if len(blank[0]) > 1:  # at the end of a prefix white space is one split, before a word its last character belongs to the word
                grown, size = self.prefix_counts(as_letters(blank[0])), 0
                for at, char in enumerate(blank[0], blank.start() + 1):
                    size += len(char.encode())
                    counts[at] = counts[blank.start()] + grown[size]
        return counts

    def _steps(self, piece: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(piece):
            word, tail = plain.groups()
            return self.word_steps[word] + (self.word_steps[tail] if tail else b"")
        counts, at = [0], 0
        for special in self.special.finditer(piece):
            base = counts[-1]
            grown = self._plain_counts(piece[at : special.end() - 1])  # before its last character a special token is plain text
            counts += [base + count for count in grown[1:]]
            counts.append(base + grown[special.start() - at] + 1)
            at = special.end()
        base = counts[-1]
        counts += [base + count for count in self._plain_counts(piece[at:])[1:]]
        return bytes([after - before & 255 for before, after in pairwise(counts)])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def tokens_before(steps: bytes, position: int) -> int:
    """Token count of a text's first `position` characters."""
    return int(np.frombuffer(steps, np.int8, min(position, len(steps))).sum(dtype=np.int64))


def longest_fit(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most `budget` tokens."""
    if len(steps) <= budget // 4:  # a character has four bytes, so four tokens, at most
        return len(steps)
    fits = np.flatnonzero(np.frombuffer(steps, np.int8).cumsum(dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def count_tokens(docs: DataFrame, tokenizer: str, budget: int, keep_steps: bool = False) -> DataFrame:
    """Exact token counts of whole texts, and where to cut them to fit a budget.

    docs has doc_id and text; other columns are ignored. tokenizer is the path of a
    byte-level BPE file that every executor can read. Returns per row of docs:
    doc_id, n_bytes (UTF-8), n_tokens, fit_chars (characters of the longest prefix
    with at most `budget` tokens) and, with keep_steps, steps: the table that
    tokens_before and longest_fit read to answer for any other prefix or budget.
    A null text counts as empty, repeated rows and null ids stay as they are, and
    an empty table gives an empty result.
    """
    columns = "doc_id long, n_bytes long, n_tokens long, fit_chars long" + ", steps binary" * keep_steps

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = vocabulary(tokenizer)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            steps = [counted.steps(text) for text in texts]
            found = [
                batch.column(0),
                pa.array([len(text.encode()) for text in texts], pa.int64()),
                pa.array([tokens_before(step, len(step)) for step in steps], pa.int64()),
                pa.array([longest_fit(step, budget) for step in steps], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(found + [pa.array(steps, pa.binary())] * keep_steps, ["doc_id", "n_bytes", "n_tokens", "fit_chars", "steps"][: 4 + keep_steps])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, columns)


def encode_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of whole texts, each closed by end_id, cut where longer than capacity.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and
    ids (binary, little-endian unsigned 32-bit). All pieces of a cut document hold
    exactly capacity ids but the first, which takes the rest. A null text counts as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = vocabulary(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches):
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encoder.ids(text) + end
                size = len(ids) // 4
                cuts = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                rows += ((doc, piece, start, stop - start, ids[4 * start : 4 * stop]) for piece, (start, stop) in enumerate(pairwise(cuts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(list(zip(*rows, strict=True)) or [[]] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")
