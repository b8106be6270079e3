import random

import numpy as np
import pytest
import xxhash

from riskloom.llm import simhash
from riskloom.llm.components import connected_components
from riskloom.llm.storage import store


def _groups(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def test_components_equal_union_find(spark):
    draw = random.Random(3)
    links = [(draw.randrange(900), draw.randrange(900)) for _ in range(500)] + [(i, i + 1) for i in range(1000, 1100)] + [(5, 5), (None, 3)]
    found = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == {i: root for i, root in _groups(real, {i for link in real for i in link}).items() if i != root}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_counts_the_bits_of_shingle_hashes():
    text = "One two\tTHREE  one two three É é"
    words = ["one", "two", "three", "one", "two", "three", "É", "é"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(6)]
    assert simhash.fingerprint(text, 3) == sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 3)
    assert simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("A b", 3) == xxhash.xxh64_intdigest(b"a b", 42)


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_bit_sliced_comparison_equals_counting_bits(radius):
    draw = np.random.default_rng(radius)
    prints = draw.integers(0, 16, 700).astype(np.uint64) << np.uint64(60) | draw.integers(0, 16, 700).astype(np.uint64)
    keys = np.sort(draw.integers(0, 30, 700))
    left, right = simhash.close_rows(keys, prints.view(np.int64), radius)
    want = {(i, j) for i in range(700) for j in range(i + 1, 700) if keys[i] == keys[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
    assert set(zip(left.tolist(), right.tolist(), strict=True)) == want


@pytest.mark.parametrize("compared", [2, 64])
def test_links_connect_all_prints_within_the_radius(spark, monkeypatch, compared):
    monkeypatch.setattr(simhash, "COMPARED", compared)
    draw = random.Random(compared)
    prints = {0}
    for centre in [draw.getrandbits(64) for _ in range(30)]:
        prints |= {centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 4))}) for _ in range(12)}
    rows = list(enumerate(sorted(prints)))
    table = store(spark.createDataFrame([(i, simhash.signed(value)) for i, value in rows], "id long, fingerprint long"))
    found = [tuple(link) for link in simhash.close_links(table, 2).collect()]
    near = [(i, j) for i, a in rows for j, b in rows if i < j and (a ^ b).bit_count() <= 2]
    ids = [i for i, _ in rows]
    assert _groups(found, ids) == _groups(near, ids)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text, "x"), (2, text, "y"), (9, text.upper(), None), (4, "something else", "x"), (5, None, "x"), (6, "", "x"), (None, text, "x"), (4, "something else", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {(3, 2), (2, 2), (9, 2), (4, 4), (5, 5), (6, 5), (None, 2)}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]
    unique = docs.where("doc_id IN (2, 3, 5, 6, 9)")
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(unique).collect()) == [2, 5]
    nameless = docs.selectExpr("CAST(null AS long) AS doc_id", "text", "fingerprint")
    assert simhash.keep_one_per_group(nameless).count() == 3
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
