import os
import random
import time
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from riskloom.llm.packing import best_fit, pack, pack_sequences
from riskloom.llm.storage import store
from riskloom.llm.tokens import Vocabulary, count_tokens, encode_documents, longest_fit, tokens_before

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "'re", "'s", "'", "é", "日本", "😀", "<|endoftext|>", "<|endof", "12", "!!", "\xa0", "²", "-----", "isn't", ",", "\r\n"]
DOCS = "doc_id long, text string, n_tokens string, sequence_id string"


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(7)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(800)] + ["x" * 3000, "ab " * 2000]


def test_every_prefix_count_equals_a_new_encoding(odd_texts):
    vocabulary, reference = Vocabulary(PATH), Tokenizer.from_file(PATH)
    for text in odd_texts[:800]:
        steps = vocabulary.steps(text)
        for end in range(len(text) + 1):
            assert tokens_before(steps, end) == len(reference.encode(text[:end], add_special_tokens=False).ids), text[:end]


def test_longest_fit_is_the_last_prefix_within_the_budget(odd_texts):
    vocabulary = Vocabulary(PATH)
    for text in odd_texts[::20]:
        steps = vocabulary.steps(text)
        for budget in (0, 1, 3, 50):
            fitting = [end for end in range(len(text) + 1) if tokens_before(steps, end) <= budget]
            assert longest_fit(steps, budget) == fitting[-1]


def test_counts_and_ids_of_a_table(spark, odd_texts):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(odd_texts)] + [(None, None, None, None), (1, odd_texts[1], "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    reference = Tokenizer.from_file(PATH)
    want = sorted((i if i is not None else -1, len((text or "").encode()), len(reference.encode(text or "", add_special_tokens=False).ids)) for i, text, *_ in rows)
    counted = count_tokens(docs, PATH, 512).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens) for r in counted) == want
    ids: dict = {}
    for r in encode_documents(docs.limit(len(odd_texts)), PATH, 100, 2).orderBy("doc_id", "piece").collect():
        assert r.length == len(r.ids) // 4 and r.start == len(ids.setdefault(r.doc_id, b"")) // 4
        assert r.length == 100 or r.piece == 0
        ids[r.doc_id] += r.ids
    for i, text in enumerate(odd_texts):
        numbers = reference.encode(text, add_special_tokens=False).ids + [2]
        assert ids[i] == b"".join(number.to_bytes(4, "little") for number in numbers)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert count_tokens(docs, PATH, 512).count() == 0
    assert pack_sequences(store(encode_documents(docs, PATH, 100, 2)), 100).count() == 0


@pytest.mark.parametrize("sizes", [[], [100], [60] * 9, [34, 33, 33] * 5, list(range(1, 101))])
def test_bins_hold_every_item_once_within_capacity(sizes):
    bins = pack(sizes, 100)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(items and sum(sizes[item] for item in items) <= 100 for items in bins)
    assert len(bins) <= len(best_fit(sizes, 100))


def test_local_search_empties_bins_that_best_fit_leaves():
    draw = random.Random(2)
    sizes = [draw.randint(330, 360) for _ in range(900)]
    assert len(pack(sizes, 1024)) < len(best_fit(sizes, 1024))


def test_local_search_exchanges_pairs_that_its_moves_brought_together():
    assert len(pack([22, 25, 25, 51, 8, 47, 27, 42, 14, 28, 11], 100)) == 3


@pytest.mark.parametrize("size", [40, 513])
def test_many_equal_pieces_pack_at_once(size):
    began = time.monotonic()
    assert len(pack([size] * 8192, 1024)) == -(-8192 // (1024 // size))
    assert time.monotonic() - began < 5


def test_sequences_are_gapless(spark):
    pieces = store(spark.range(3000).selectExpr("id % 50 AS doc_id", "cast(id AS int) AS piece", "id * 37 % 100 + 1 AS length", "'x' AS offset"))
    placed = pack_sequences(pieces, 100).orderBy("sequence_id", "offset").collect()
    assert len(placed) == 3000
    for before, after in pairwise(placed):
        assert after.offset == (before.offset + before.length if before.sequence_id == after.sequence_id else 0)
        assert after.offset + after.length <= 100
