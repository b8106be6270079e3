"""Documents that contain items of an evaluation benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import broadcast_if_small, store

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words_of(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1), "")


def shingles(words: str, width: int) -> Column:
    """All runs of width neighbouring words."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    return F.when(F.size(words) >= width, F.transform(starts, lambda start: F.slice(words, start, width))).otherwise(F.array().cast("array<array<string>>"))


def benchmark_shingles(benchmark: DataFrame) -> DataFrame:
    """One row per item: item_id, width and its shingles, repeats included. An item of fewer than five words is one shingle."""
    items = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    parts = [shingles("words", width) for width in range(1, SHINGLE_WORDS + 1)]
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    chosen = F.element_at(F.array(*parts), width)
    return items.select("item_id", width.alias("width"), chosen.alias("shingles"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item of whose word shingles it contains the given share.

    Items are partitioned by size, in classes that double. An item's sketch holds its
    smallest shingle hashes, one more than an item of its class may miss, so a document
    that contains enough of the item has at least one of them whatever its own length.
    Documents that share a sketch hash are then verified by their exact shingles.

    docs has doc_id and text, benchmark item_id and text; other columns are ignored.
    Returns doc_id, text_hash, item_id, n_shingles, n_shared and containment. Texts
    without words match nothing; repeated rows of a document give one pair; an item that
    occurs twice counts once if its text is the same, and by all its shingles if not.
    """
    items = benchmark_shingles(benchmark).select("item_id", "width", F.explode("shingles").alias("shingle")).distinct()
    items = store(items.withColumn("hash", F.xxhash64("shingle")))
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_shingles"), F.array_sort(F.collect_set("hash")).alias("hashes"))
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))  # of the item's size class
    missing = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    sketch = store(sizes.select(F.explode(F.slice("hashes", F.lit(1), missing + 1)).alias("hash")).distinct())
    top = sketch.agg(F.max("hash")).first()[0]
    widths = [row.width for row in items.select("width").distinct().orderBy("width").collect()]
    none = F.array().cast("array<array<string>>")

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    worded = texts.select("doc_id", "text_hash", words_of("text").alias("words"))
    hashed = F.concat(F.array().cast("array<bigint>"), *[F.transform(shingles("words", width), lambda shingle: F.xxhash64(shingle)) for width in widths])
    low = worded.select("doc_id", "text_hash", F.explode(F.filter(hashed, lambda value: value <= F.lit(top))).alias("hash"))
    suspects = store(low.join(broadcast_if_small(sketch, 16), "hash", "left_semi").select("doc_id", "text_hash").distinct())

    same = texts["doc_id"].eqNullSafe(suspects["doc_id"]) & (texts["text_hash"] == suspects["text_hash"])
    suspected = texts.join(broadcast_if_small(suspects, 24), same, "left_semi").select("doc_id", "text_hash", words_of("text").alias("words"))
    exact = suspected.select("doc_id", "text_hash", F.explode(F.concat(none, *[shingles("words", width) for width in widths])).alias("shingle"))
    met = exact.join(broadcast_if_small(items, 200), "shingle").select("doc_id", "text_hash", "item_id", "shingle").distinct()
    shared = met.groupBy("doc_id", "text_hash", "item_id").agg(F.count("*").alias("n_shared"))
    pairs = shared.join(broadcast_if_small(store(sizes.select("item_id", "n_shingles")), 24), "item_id")
    share = F.col("n_shared") / F.col("n_shingles")
    return pairs.select("doc_id", "text_hash", "item_id", "n_shingles", "n_shared", share.alias("containment")).where(F.col("containment") >= containment)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """docs without the texts that contain a benchmark item; all columns stay."""
    found = store(find_contamination(docs, benchmark, containment).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct())
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    return docs.join(broadcast_if_small(found, 24), same, "left_anti")
