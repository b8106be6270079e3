"""Idempotent table sinks for ``foreachBatch``.

Every micro-batch stores only its own rows, as a committed table of its own
(see ``riskloom.sources.publish``).  A keyed table is the merge of its batches
when it is read.  The merge is associative, commutative and idempotent (a
greatest or least row per key, a union of sets), so the result does not depend
on batch boundaries or order, and a batch that is replayed after a failure
changes nothing.  Now and then the stored batches are merged into one, so a
reader never has many to combine.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.publish import publish, published_names, read_published


#: Stored batches at which they are merged into one table.
COMPACT_AFTER = 50


class BatchFileSink:
    """``foreachBatch`` target storing each batch's rows as table ``batch=<id>`` below ``root/name``.

    A replayed batch commits a newer version of its own table; readers take
    the newest committed version per batch, so every batch counts once.
    """

    def __init__(self, root: str, name: str, prepare: Callable[[DataFrame], DataFrame]) -> None:
        self.root, self.name, self.prepare = root, name, prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        publish(self.prepare(batch), f"{self.root}/{self.name}", f"batch={batch_id}")


def read_batches(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Union of the newest committed version of every stored batch (None when there is none)."""
    folder = f"{root}/{name}"
    parts = [read_published(spark, folder, b) for b in published_names(spark, folder)]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class KeyedMergeSink:
    """``foreachBatch`` target for a keyed table ``root/name``, stored as deltas.

    ``prepare`` turns a raw batch into rows of the stored schema; ``merge``
    reduces any union of such rows to one row per key.
    """

    def __init__(
        self,
        root: str,
        name: str,
        prepare: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.root, self.name, self.merge = root, name, merge
        self.deltas = BatchFileSink(root, name, lambda batch: merge(prepare(batch)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.deltas(batch, batch_id)
        spark, folder = batch.sparkSession, f"{self.root}/{self.name}"
        if len(_unmerged(spark, folder)) > COMPACT_AFTER:
            publish(read_merged(spark, self.root, self.name, self.merge), folder, f"upto={batch_id}")


def _unmerged(spark: SparkSession, folder: str) -> list[str]:
    """The newest merged table, if any, and the batches stored after it."""
    stored = {tuple(name.split("=")) for name in published_names(spark, folder)}
    last = max((int(number) for kind, number in stored if kind == "upto"), default=-1)
    later = sorted(int(number) for kind, number in stored if kind == "batch" and int(number) > last)
    return [f"upto={last}"] * (last >= 0) + [f"batch={number}" for number in later]


def read_merged(spark: SparkSession, root: str, name: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The keyed table ``root/name``: its stored batches merged to one row per key."""
    folder = f"{root}/{name}"
    parts = [read_published(spark, folder, part) for part in _unmerged(spark, folder)]
    if not parts:
        raise FileNotFoundError(f"no stored batch of {name} under {root}")
    return merge(reduce(DataFrame.unionByName, parts))
