import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import alignment
from riskloom.llm.perfect_hash import PerfectHash

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PARTS = ["a", "the", "ing", " ", " ", "  ", "\n", "\t", "'re", "'", "é", "日本", "😀", "<|endoftext|>", "</s>", "<0x41>", "12", "!!", "\xa0", "\x00", "▁", "\r\n", "Ünder", "tokenizer", "́", " "]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    return [None, "", " ", "\n", "▁", "a b", " a", "a "] + ["".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(1500)] + ["word and more\n" * 3000, "x" * 4000]


def brute_force(texts):
    """Whole texts at once, token by token."""
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    letters = {letter: byte for byte, letter in alignment.BYTE_LETTERS.items()}
    aligned = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        left = [bytes(letters[letter] for letter in first.id_to_token(i)) for i in a]
        right = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(left) != (" " + text).encode() or b"".join(right) != (" " + text).encode():
            aligned.append(([], [], []))
            continue
        spans = []
        for ids, parts in ((a, left), (b, right)):
            ends = np.cumsum([len(part) for part in parts]).tolist()
            spans.append([(i, end - len(part), end) for i, part, end in zip(ids, parts, ends, strict=True)])
        links, low = [], 0
        for i, start, end in spans[0]:
            while spans[1][low][2] <= start:
                low += 1
            links += [(i, j) for j, other, stop in spans[1][low : low + end - start + 1] if other < end and stop > start]
        shared = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
        groups, ids = [], [iter(side) for side in spans]
        for cut in shared:
            group = []
            for side in ids:
                group.append([])
                for i, _, end in side:
                    group[-1].append(str(i))
                    if end == cut:
                        break
            groups.append("|".join(map(",".join, group)))
        aligned.append((spans, links, groups))
    counts = Counter(link for _, links, _ in aligned for link in links)
    highest = {}
    for (_, j), count in counts.items():
        highest[j] = max(count, highest.get(j, 0))
    return [
        (*(map(len, spans) if spans else (0, 0)), len(groups), len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), ";".join(groups))
        for spans, links, groups in aligned
    ]


def aligned(spark, texts):
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)], "doc_id int, text string, groups string, row int")
    return [tuple(row)[1:] for row in alignment.align_tokenizers(docs, FIRST, SECOND).orderBy("doc_id").collect()]


def test_alignment_equals_brute_force_over_whole_texts(spark, texts):
    assert aligned(spark, texts) == brute_force(texts)


def test_counts_in_several_tables(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS", 700)
    assert aligned(spark, texts[:300]) == brute_force(texts[:300])


def test_pieces_are_forgotten_without_loss(texts, monkeypatch, spark):
    monkeypatch.setattr(alignment, "PIECES", 50)
    assert aligned(spark, texts) == brute_force(texts)


def test_tables_without_texts(spark):
    assert aligned(spark, []) == []
    assert aligned(spark, [None, ""]) == [(0, 0, 0, 0, 0, 0, "")] * 2


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_perfect_hash_numbers_every_key_once(size):
    keys = np.unique(np.random.default_rng(size).integers(-(2**62), 2**62, size))
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(len(keys)))
