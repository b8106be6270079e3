"""Placement of documents in storage shards by a weighted hash tree."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows numbered together in one task.
RUN_ROWS = 10_000


class Shard(NamedTuple):
    """A leaf of the tree; shards of one rack, and racks of one region, share its name."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Equal shards numbered from 0, two to a rack and four to a region."""
    return [Shard(f"region {number // 4}", f"rack {number // 2}", number) for number in range(shards)]


def add_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own: all others keep their weights, so only the new one gains rows."""
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(f"region of {number}", f"rack of {number}", number, weight)]


def weighted_draw(key: Column, children: Column) -> Column:
    """The child (struct of name and weight) with the first arrival for this key.

    Each child's arrival time is drawn from the hash of key and name at a rate equal to
    its weight, so children win in proportion to weight, and a child whose weight grows
    only takes keys from others.
    """

    def arrival(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("time"), child["name"].alias("name"))

    return F.array_min(F.transform(children, arrival))["name"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Descend from regions to racks to shards, drawing one child by weight at each level."""

    def children(parents: list[str], names: list[str]) -> Column:
        weights: dict[str, dict[str, float]] = {}
        for parent, name, shard in zip(parents, names, tree, strict=True):
            group = weights.setdefault(parent, {})
            group[name] = group.get(name, 0.0) + shard.weight
        entries = ((F.lit(parent), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight")) for name, weight in group.items()])) for parent, group in weights.items())
        return F.create_map(*[part for entry in entries for part in entry])

    regions, racks, numbers = [shard.region for shard in tree], [shard.rack for shard in tree], [str(shard.number) for shard in tree]
    node = F.lit("")
    for parents, names in (([""] * len(tree), regions), (regions, racks), (racks, numbers)):
        node = weighted_draw(key, F.element_at(children(parents, names), node))
    return node.cast("int")


def place_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """Shard and slot of every document.

    The key of a document is its doc_id, so its shard depends on the id and the tree
    alone, and changing a weight moves documents only into or out of the subtrees whose
    weights change. docs has doc_id and text. Returns doc_id, size (UTF-8 bytes of the
    text, null counting as none, plus 1), text_crc32, shard, slot (gapless from 0 in each
    shard) and grown_shard, the shard in the tree `grown`. Rows with a null or repeated
    id go to one shard together and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    runs = max(1, docs.count() // RUN_ROWS // len(tree))
    key = F.col("doc_id")
    shard, run = shard_of(key, tree).alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run")
    counts = docs.select(F.col("doc_id").cast("long")).select(shard, run).groupBy("shard", "run").count()
    before = counts.selectExpr("shard", "run", "sum(count) OVER (PARTITION BY shard ORDER BY run) - count AS before")
    placed = rows.select("*", shard, shard_of(key, grown).alias("grown_shard"), run)
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, run ORDER BY doc_id, text_crc32, size) - 1 AS place")
    return numbered.join(before, ["shard", "run"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard")
