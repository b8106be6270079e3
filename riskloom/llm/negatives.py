"""Hard negatives for contrastive training: rows of another label that score almost like true matches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import store

#: Reference directions, chosen among the rows of a sample of this size.
DIRECTIONS = 8
SAMPLE = 1024
#: Neighbouring rows that are judged together by their angles.
WINDOW = 512
#: Anchors searched in one pass over the rows: some 40 MB in every worker.
ANCHORS = 32768
#: Anchors scored together, and scores found before they are cut to the best ones.
SCORED = 1024
FOUND = 1 << 20
#: Products of whole numbers are exact in floating point up to here.
EXACT = 2.0**53
LIMITS = (-(2**63), 2**63 - 1)
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """id, label and vector of rows, each component x as the whole number floor(scale * x).

    Rows without an id, label or vector, and those with a missing or infinite component, drop
    out. Of rows that share an id the one with the smallest label and vector stays.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("id", "row.*")


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def common(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices cut to the shorter row length: components past it add nothing to a product."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width], right[:, :width]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact as long as they fit 64 bits."""
    left, right = common(left, right)
    if left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < EXACT:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def angles_to(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Angle of every vector to every direction of length 1; a right angle for a zero vector."""
    left, right = common(vectors, directions)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(left @ right.T / np.where(lengths > 0, lengths, 1), -1, 1))


def reference_directions(vectors: DataFrame) -> np.ndarray:
    """Directions far from each other: each is the sampled row with the greatest angle to those before it."""
    sample = matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks())
    sample = sample[np.linalg.norm(sample, axis=1) > 0]
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    chosen = sample[:1]
    while 0 < len(chosen) < min(DIRECTIONS, len(sample)):
        chosen = np.vstack([chosen, sample[np.argmax(angles_to(chosen, sample).min(axis=1))]])
    return chosen


def angle_index(vectors: DataFrame) -> DataFrame:
    """The vectors with their angles to the reference directions, stored so that neighbours lie in like directions.

    Rows are dealt by direction, angle and id, so one very common vector spreads over partitions.
    """
    directions = reference_directions(vectors)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(directions, matrix(batch.column("vector"))) if len(directions) else np.zeros((batch.num_rows, 1))
            nearest = angles.argmin(axis=1)
            offsets = np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32)
            added = [pa.ListArray.from_arrays(offsets, angles.ravel()), pa.array(nearest, pa.int32()), pa.array(angles[np.arange(len(angles)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "angles", "nearest", "angle"])

    label = vectors.schema["label"].dataType.simpleString()
    measured = vectors.mapInArrow(measure, f"id long, label {label}, vector array<long>, angles array<double>, nearest int, angle double")
    order = ["nearest", "angle", "id"]
    return store(measured.repartitionByRange(*order).sortWithinPartitions(*order).drop("nearest", "angle"))


class Anchors:
    """Anchors with, for each, score ranges to search: the best `keep` rows of each range are wanted."""

    def __init__(self, rows: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int):
        columns = {name: rows[name].combine_chunks() for name in ("id", "label", "vector", "angles")}
        self.ids, self.labels = columns["id"].to_numpy(), columns["label"].to_numpy(zero_copy_only=False)
        self.vectors, self.angles = matrix(columns["vector"]), matrix(columns["angles"])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.low, self.high, self.same_label, self.keep = low, high, same_label, keep


class Search:
    """The best rows seen so far for every range of every anchor."""

    def __init__(self, anchors: Anchors):
        self.anchors, self.low = anchors, anchors.low.copy()
        self.best = [np.zeros(0, np.int64)] * 3  # range number, score, id
        self.found: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0
        self.scored = 0

    def overlapping(self, lengths: np.ndarray, angles: np.ndarray) -> np.ndarray:
        """Anchors with a range that scores of these rows can fall in.

        By the triangle inequality two vectors are at least as far apart as their angles
        to a reference direction differ, and at most as far as these add up to. The cosines
        of these limits, times both lengths, bound the score; a small addition covers rounding.
        """
        anchors = self.anchors
        least, most = angles.min(axis=0), angles.max(axis=0)
        near = np.maximum(0, np.maximum(least - anchors.angles, anchors.angles - most)).max(axis=1)
        far = np.minimum(np.pi, np.minimum(anchors.angles + most, 2 * np.pi - anchors.angles - least)).min(axis=1)
        highest, lowest = np.cos(near), np.cos(np.maximum(near, far))
        slack = 1 + 1e-6 * anchors.lengths * lengths.max()
        upper = anchors.lengths * highest * np.where(highest > 0, lengths.max(), lengths.min()) + slack
        lower = anchors.lengths * lowest * np.where(lowest > 0, lengths.min(), lengths.max()) - slack
        return np.flatnonzero(((upper[:, None] >= self.low) & (lower[:, None] <= anchors.high)).any(axis=1))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray) -> None:
        anchors, ranges = self.anchors, self.low.shape[1]
        wanted = self.overlapping(np.linalg.norm(vectors, axis=1), angles)
        for at in range(0, len(wanted), SCORED):
            chosen = wanted[at : at + SCORED]
            scores = products(anchors.vectors[chosen], vectors)
            self.scored += scores.size
            fitting = ((anchors.labels[chosen, None] == labels) == anchors.same_label) & (anchors.ids[chosen, None] != ids)
            for number in range(ranges):
                rows, places = np.nonzero(fitting & (scores >= self.low[chosen, number, None]) & (scores <= anchors.high[chosen, number, None]))
                self.found.append((chosen[rows] * ranges + number, scores[rows, places], ids[places]))
                self.waiting += len(rows)
            if self.waiting > FOUND:
                self.cut()

    def cut(self) -> None:
        """Keep the best of every range; from then on only scores as high as its last one count."""
        slots, scores, ids = (np.concatenate(parts) for parts in zip(self.best, *self.found, strict=True))
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        kept, last = rank < self.anchors.keep, rank == self.anchors.keep - 1
        self.best, self.found, self.waiting = [slots[kept], scores[kept], ids[kept]], [], 0
        self.low.reshape(-1)[slots[last]] = scores[last]


def search(index: DataFrame, anchors: Anchors) -> DataFrame:
    """For every anchor and range (`place`, from 0) its best rows: anchor_id, place, id, score and rank (from 1).

    Higher scores come first, ties by smaller id.
    """
    shared = index.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(shared.value)
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False)
            vectors, angles = matrix(batch.column("vector")), matrix(batch.column("angles"))
            for at in range(0, batch.num_rows, WINDOW):
                state.add(*(part[at : at + WINDOW] for part in (ids, labels, vectors, angles)))
        state.cut()
        slots, scores, found = state.best
        rows, places = np.divmod(slots, state.low.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (state.anchors.ids[rows], places, found, scores)], ["anchor_id", "place", "id", "score"])

    found = index.mapInArrow(scan, "anchor_id long, place long, id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.keep)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    rows has id (long), label (a number) and vector (array of numbers); other columns are
    ignored. is_anchor tells by id and label which rows are anchors. A score is the inner
    product of the vectors as whole numbers (see whole_vectors) and must fit a long. An
    anchor's positives are its best other rows of the same label; the negatives of a
    positive are the best rows of another label that score least_percent to 100 percent
    of the positive's score. Ties go to the smaller id, rows with the same id count as one, and
    missing components at the end of a vector count as zero. An empty table, and anchors
    without a positive or negative, give no rows.

    All rows are read twice for every ANCHORS anchors, however they are spread.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    index = angle_index(whole_vectors(rows, scale))
    queries = index.where(is_anchor)
    rounds = -(-queries.count() // ANCHORS)
    parts = [index.sparkSession.createDataFrame([], RESULT)]
    for number in range(rounds):
        anchors = queries.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).orderBy("id").toArrow()
        if not anchors.num_rows:
            continue
        lowest, highest = (np.full((anchors.num_rows, 1), limit, np.int64) for limit in LIMITS)
        matches = search(index, Anchors(anchors, lowest, highest, True, positives)).toArrow()
        place = {anchor: row for row, anchor in enumerate(anchors["id"].to_pylist())}
        at = np.array([place[anchor] for anchor in matches["anchor_id"].to_pylist()], np.int64), matches["rank"].to_numpy() - 1
        high, low = (np.full((anchors.num_rows, positives), limit, np.int64) for limit in LIMITS)  # a place without a positive stays empty
        high[at] = matches["score"].to_numpy()
        low[at] = -(-least_percent * matches["score"].to_numpy() // 100)
        near = search(index, Anchors(anchors, low, high, False, negatives)).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        known = index.sparkSession.createDataFrame(matches.select(["anchor_id", "rank", "id", "score"]).rename_columns(["anchor_id", "place", "positive_id", "positive_score"]))
        known = known.withColumn("place", F.col("place").cast("long") - 1)
        parts.append(store(near.join(known, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    return reduce(DataFrame.unionByName, parts)
