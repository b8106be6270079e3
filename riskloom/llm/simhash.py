"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import small_batches
from riskloom.llm.components import connected_components
from riskloom.llm.storage import broadcast_if_small, store

SEED = 42
#: Shingles counted at a time, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints that share a comparison key and are still compared with each other.
#: Larger groups are linked through common neighbours instead.
COMPARED = 64


def fingerprint(text: str, width: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if set in over half of their hashes."""
    words = text.encode().lower().split()  # on bytes both work on ASCII alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        hashes = b"".join([digest(joined[start:end], SEED) for start, end in zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=True)])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes())


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row of docs."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.array([fingerprint(text, width) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of packed words: bit i of row k is bit k of fingerprint i. One empty word follows."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8 + 8)))).view(np.uint64)


def close_rows(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with the same key whose fingerprints differ in at most radius bits.

    Rows come sorted by key. The fingerprints are stored as vertical bit planes, so one
    machine word compares 64 rows with the rows `step` places on. Bitwise carry-save
    counters add up the differing planes; they start so that the count radius + 1
    carries out. A word is abandoned as soon as all its rows have exceeded the radius.
    """
    planes, size = bit_planes(prints), len(prints)
    digits = (radius + 1).bit_length()
    start = (1 << digits) - radius - 1
    full = np.uint64(2**64 - 1)
    lefts, rights = [], []
    for step in range(1, size):
        same = keys[step:] == keys[:-step]
        if not same.any():
            break
        apart = ~np.pad(np.packbits(same, bitorder="little"), (0, -(-(-len(same) // 8)) % 8)).view(np.uint64)
        alive = np.flatnonzero(apart != full)
        apart = apart[alive]
        counters = [np.full(len(alive), full if start >> digit & 1 else 0, np.uint64) for digit in range(digits)]
        skip, shift = divmod(step, 64)
        for number, plane in enumerate(planes):
            later = plane[alive + skip] >> np.uint64(shift)
            if shift:
                later |= plane[alive + skip + 1] << np.uint64(64 - shift)
            carry = plane[alive] ^ later
            for digit in range(digits):
                counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
            apart |= carry
            if number % 8 == 7:
                kept = apart != full
                if not kept.any():
                    alive = alive[:0]
                    break
                alive, apart, counters = alive[kept], apart[kept], [counter[kept] for counter in counters]
        if len(alive):
            near = np.unpackbits((~apart).view(np.uint8), bitorder="little").reshape(-1, 64)
            word, bit = np.nonzero(near)
            left = alive[word] * 64 + bit
            lefts.append(left)
            rights.append(left + step)
    return tuple(np.concatenate(found) if found else np.zeros(0, np.int64) for found in (lefts, rights))


def shared_keys(radius: int) -> list[int]:
    """Bit masks of which two fingerprints within the radius agree on at least one.

    64 bits in radius + 2 blocks: that many differing bits leave two blocks untouched.
    """
    blocks = radius + 2
    cuts = [64 * block // blocks for block in range(blocks + 1)]
    parts = [(1 << end) - (1 << start) for start, end in pairwise(cuts)]
    return [first | second for first, second in combinations(parts, 2)]


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b that connect the ids of fingerprints within radius (even) differing bits.

    prints is a stored table of id and fingerprint, each fingerprint once. Prints that
    agree on two blocks of bits are compared bit-sliced. Where over COMPARED prints do,
    comparing would grow with the square of their number; these are linked through all
    values within half the radius instead, as two prints share such a value exactly if
    they are within the radius.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = F.array(*[F.lit(signed(mask)).cast("long") for mask in shared_keys(radius)])
    keyed = prints.select("id", "fingerprint", F.explode(masks).alias("mask")).withColumn("key", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    shared = store(keyed.join(keyed.groupBy("key").count().where("count > 1"), "key").select("key", "id", "fingerprint", "count"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a batch's last key waits for the next batch."""
        rows = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = [np.concatenate((old, column.to_numpy())) for old, column in zip(rows, batch.columns, strict=True)]
            end = int(np.searchsorted(rows[0], rows[0][-1])) if batch is not None and len(rows[0]) else len(rows[0])
            left, right = close_rows(rows[0][:end], rows[2][:end], radius)
            yield pa.RecordBatch.from_arrays([pa.array(rows[1][left]), pa.array(rows[1][right])], ["a", "b"])
            rows = [column[end:] for column in rows]

    compared = shared.where(F.col("count") <= COMPARED).select("key", "id", "fingerprint").repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")
    flips = [signed(sum(1 << bit for bit in chosen)) for size in range(radius // 2 + 1) for chosen in combinations(range(64), size)]
    crowded = shared.where(F.col("count") > COMPARED).select("id", "fingerprint").distinct()
    near = crowded.select("id", "fingerprint", F.explode(F.array(*[F.lit(flip).cast("long") for flip in flips])).alias("flip")).select("id", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    least = near.groupBy("value").agg(F.min("id").alias("a"), F.count("*").alias("prints")).where("prints > 1")
    return compared.unionByName(near.join(least, "value").select("a", F.col("id").alias("b")).where("a <> b"))


def near_duplicate_groups(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most radius differing bits.

    docs has doc_id and text; other columns are ignored. Shingles are width words
    (a shorter text is one shingle); texts without words, null included, have
    fingerprint zero and are linked like any other. Returns per row of docs: doc_id,
    fingerprint (signed long) and component_id, the smallest doc_id reachable over
    links. Rows without an id join the group of their fingerprint but never name it.
    """
    prints = store(fingerprints(docs, width))
    first = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL"))
    roots = connected_components(close_links(first, radius))
    groups = first.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """docs without its near-duplicates: exactly one row of each group stays, that with the smallest id.

    Rows without an id come last in a group. Of rows with the same id any one may stay.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        groups = near_duplicate_groups(docs, width, radius)
        extra = store(groups.where("component_id < doc_id").select(F.col("doc_id").alias("extra_id")))
        return docs.join(broadcast_if_small(extra, 16), docs["doc_id"] == extra["extra_id"], "left_anti")
    # Ids do not tell the rows apart, so stored row numbers do.
    row = f"row_{uuid.uuid4().hex}"
    numbered = store(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"), width, radius)
    ids = numbered.select(row, F.col("doc_id").alias("id"))
    first = groups.join(ids, groups["doc_id"] == ids[row]).groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", row)).alias("first"))
    kept = store(first.select(F.col(f"first.{row}").alias(row)))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)
