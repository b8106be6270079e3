import collections
import random
import re

from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated, find_contamination
from riskloom.llm.language import Classifier, identify_language, sample_texts
from riskloom.llm.quality_rules import judge_quality, with_measures
from riskloom.llm.sharding import Shard, add_shard, even_tree, place_documents
from riskloom.llm.site_quality import rate_documents
from riskloom.llm.storage import store

WORD = r"[^\x20\x09-\x0D]+"


def _measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(windows)
    repeated = {at + i for at, window in enumerate(windows) if often[window] > 1 for i in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a ", "b ", "c\n", "é😀 ", "#|", "\n", "\t", "\xa0"], k=draw.randint(0, 40))) for _ in range(400)] + [None, "", "a b c", "a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in with_measures(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(r.text)


def _corpus(draw, good=400, bad=40):
    """Invented prose, and the same kind of prose with one word repeated over and over or signs behind every word."""
    def prose():
        return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(80)]

    repeated = [" ".join(word for word in prose()[:4] for _ in range(20)) for _ in range(bad)]
    return [" ".join(prose()) for _ in range(good)], repeated + [" ".join(f"{word}%%%" for word in prose()) for _ in range(bad)]


def test_rules_learn_which_texts_are_faulty(spark):
    good, bad = _corpus(random.Random(5))
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(good + bad)], "doc_id long, text string, quality double")
    judged = judge_quality(store(with_measures(docs).drop("text"))).collect()
    assert len(judged) == len(good + bad)
    assert all((r.quality >= 0.5) == (r.doc_id < len(good)) for r in judged)
    assert judge_quality(store(with_measures(docs.limit(0)).drop("text"))).count() == 0


def test_classifier_and_sites_rate_documents(spark):
    good, bad = _corpus(random.Random(6))
    rows = [(i, text, "poor site" if i >= len(good) else f"site {i % 5}", None if i % 7 else "p") for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame(rows + [(None, None, None, None)], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(0, len(rows), 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    rated = rate_documents(docs, labels, "host", "path").collect()
    assert len(rated) == len(rows) + 1
    held_out = [r for r in rated if r.doc_id is not None and r.doc_id % 2]
    assert sum((r.quality >= 0.5) == (r.doc_id < len(good)) for r in held_out) >= 0.98 * len(held_out)
    assert max(r.host_quality for r in held_out if r.doc_id >= len(good)) < min(r.host_quality for r in held_out if r.doc_id < len(good))
    assert rate_documents(docs.limit(0), labels, "host", "path").count() == 0
    assert {r.evidence for r in rate_documents(docs, labels.limit(0), "host", "path").collect()} == {0.5}


def test_containment_search_equals_brute_force(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(draw.choices(words, k=size)) for size in (3, 5, 6, 12, 30, 31, 80, 200)]
    texts = []
    for number in range(300):
        text = draw.choices(words, k=draw.randint(0, 300))
        if number % 3 == 0:  # an item, some of them with changed words
            passage = draw.choice(items).split()
            for _ in range(number % 4):
                passage[draw.randrange(len(passage))] = "changed"
            text[5:5] = passage
        texts.append(", ".join(text).upper())
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (0, texts[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, ""), (98, None)], "item_id long, text string")

    def shingles(text, width):
        parts = re.findall(r"w\d+|changed", text.lower())
        return {tuple(parts[i : i + width]) for i in range(len(parts) - width + 1)}

    want = set()
    for item, text in enumerate(items):
        width = min(5, len(text.split()))
        parts = shingles(text, width)
        want |= {(doc, item) for doc, whole in enumerate(texts) if len(parts & shingles(whole, width)) >= 0.8 * len(parts)}
    found = find_contamination(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and found.count() == len(want)
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == {None, *range(len(texts))} - {doc for doc, _ in want}
    assert find_contamination(docs, benchmark.limit(0)).count() == find_contamination(docs.limit(0), benchmark).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    samples = sample_texts(docs.filter("doc_id % 4 > 0"), 200, 1000)
    assert list(samples)[0] == "en" and all(len(text) <= 200 * 1001 for text in samples.values())
    found = identify_language(docs.filter("doc_id % 4 = 0"), samples)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.98


def test_texts_without_a_clear_language_are_rejected(spark):
    samples = {"en": "the cat and the dog sat there with them", "de": "der Hund und die Katze waren dort bei ihnen"}
    docs = spark.createDataFrame([(1, "the dog and the cat sat there"), (2, None), (3, "123 ²½ --"), (4, "xq"), (5, "Katze und Hund waren dort")], "score long, text string")
    rows = {i: r for i, r in zip((1, 2, 3, 4, 5), identify_language(docs.coalesce(1), samples, 0.01).collect(), strict=True)}
    assert [rows[i].lang_pred for i in rows] == ["en", "und", "und", "en", "de"]
    assert [rows[i].rejected for i in rows] == [False, True, True, True, False]
    assert Classifier({}).classify("text") == ("und", 0.0)
    assert identify_language(docs.limit(0), samples).count() == 0


def test_shards_are_gapless_and_growth_moves_rows_only_there(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id % 3 = 0, null, 'é') AS text", "'x' AS shard").union(spark.sql("SELECT null, 'a', 'x' UNION ALL SELECT 5, 'é', 'x'"))
    tree = even_tree(16)
    rows = place_documents(docs, tree, add_shard(tree)).collect()
    assert len(rows) == 6002 and {r.size for r in rows} == {1, 2, 3}
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert sorted(slots) == list(range(16)) and all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(300 <= len(found) <= 450 for found in slots.values())
    assert place_documents(docs.limit(0), tree, tree).count() == 0


def test_changed_weights_move_documents_only_between_changed_subtrees(spark):
    tree = even_tree(16)
    heavier = [Shard(s.region, s.rack, s.number, 3.0 if s.number == 5 else 1.0) for s in tree]
    rows = place_documents(spark.range(4000).selectExpr("id AS doc_id", "'' AS text"), tree, heavier).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert moved and all(r.grown_shard // 4 == 1 for r in moved)
