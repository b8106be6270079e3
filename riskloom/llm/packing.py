"""Packing of documents into training sequences of a fixed token capacity."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces packed together in one task. A group wastes at most about one sequence,
#: so larger groups gain next to nothing, and memory stays the same at every table size.
GROUP_PIECES = 8192


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items, largest first, into the fullest bin that still takes them; returns the items of each bin."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        with_room[room - size].append(chosen)
        rooms |= 1 << room - size
    return bins


class _Underfull:
    """The bins with room, and the exchanges between them."""

    def __init__(self, bins: list[list[int]], sizes: list[int], capacity: int):
        self.bins, self.size, self.capacity = bins, np.array(sizes, np.int64), capacity
        self.fill = np.array([sum(sizes[item] for item in items) for items in bins], np.int64)
        self.bin_of = np.zeros(len(sizes), np.int64)
        for number, items in enumerate(bins):
            self.bin_of[items] = number

    def list_partners(self) -> None:
        """List the items, and the pairs that now share a bin; of equal sizes in a bin one stands for all."""
        singles, pairs = [], []
        for items in self.bins:
            by_size: dict[int, list[int]] = {}
            for item in items:
                by_size.setdefault(int(self.size[item]), []).append(item)
            kinds = list(by_size.values())
            singles += [kind[0] for kind in kinds]
            pairs += [(kind[0], other[0]) for at, kind in enumerate(kinds) for other in kinds[:at]]
            pairs += [kind[:2] for kind in kinds if len(kind) > 1]
        self.singles = np.array(singles, np.int64).reshape(-1, 1)
        self.pairs = np.array(pairs, np.int64).reshape(-1, 2)

    def waste(self) -> int:
        used = self.fill[self.fill > 0]
        return int(len(used) * self.capacity - used.sum())

    def shift(self, item: int, back: Iterable[int], target: int) -> None:
        source = int(self.bin_of[item])
        for moved, goal in ((item, target), *((other, source) for other in back)):
            self.bins[self.bin_of[moved]].remove(moved)
            self.fill[self.bin_of[moved]] -= self.size[moved]
            self.bins[goal].append(moved)
            self.fill[goal] += self.size[moved]
            self.bin_of[moved] = goal

    def improve(self, item: int) -> bool:
        """Send an item to another bin, for nothing, one smaller item or two, if that increases the sum of squared fills."""
        source = self.bin_of[item]
        least = self.fill[source] - self.fill  # a target's gain must exceed this
        free = self.capacity - self.fill
        free[source] = -1
        gain = self.size[item]
        moves = np.flatnonzero((free >= gain) & (gain > least) & (self.fill > 0))
        if len(moves):
            self.shift(item, (), int(moves[np.argmin(free[moves])]))
            return True
        for others in (self.singles, self.pairs):
            targets = self.bin_of[others[:, 0]]
            gains = gain - self.size[others].sum(axis=1)
            good = (gains > 0) & (gains <= free[targets]) & (gains > least[targets]) & (self.bin_of[others[:, -1]] == targets)
            if good.any():
                best = int(np.argmax(np.where(good, gains, 0)))
                self.shift(item, others[best].tolist(), int(targets[best]))
                return True
        return False


def empty_bins(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Local search between underfull bins that increases squared fill until bins empty.

    Starting with the emptiest bin, each of its items is moved to another bin, or
    exchanged for one or two smaller items there. Each step increases the sum of
    squared fills, so the search ends; it also ends when the room left is less than
    one bin, as no packing is then smaller.
    """
    full = [items for items in bins if sum(sizes[item] for item in items) == capacity]
    search = _Underfull([items for items in bins if sum(sizes[item] for item in items) < capacity], sizes, capacity)
    improved = True
    while improved and search.waste() >= capacity:
        improved = False
        search.list_partners()  # moves of the last pass have brought others together
        for source in np.argsort(search.fill, kind="stable").tolist():
            stuck = 0  # size that found no exchange since the last one that did
            for item in sorted(search.bins[source], key=lambda item: -sizes[item]):
                if search.bin_of[item] == source and sizes[item] != stuck:
                    stuck = 0 if search.improve(item) else sizes[item]
                    improved |= not stuck
            if search.waste() < capacity:
                break
    return full + [items for items in search.bins if items]


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items of the given sizes (1 to capacity) into few bins; returns the items of each bin."""
    return empty_bins(best_fit(sizes, capacity), sizes, capacity)


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a sequence and its place there, with as few sequences as the search finds.

    pieces is a stored table with doc_id, piece and length (1 to capacity); its other
    columns are kept, and any named sequence_id or offset are replaced. Pieces are
    dealt by hash into groups of about GROUP_PIECES, each packed by itself. Repeated
    rows are packed as often as they occur; an empty table gives an empty result.
    Returns the columns of pieces, sequence_id (unique, not gapless) and offset (tokens
    before the piece in its sequence).
    """
    pieces = pieces.drop("sequence_id", "offset", "pack_group")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable", ignore_index=True)
        sizes = rows["length"].tolist()
        bins = pack(sizes, capacity)
        order = [item for items in bins for item in items]
        rows = rows.iloc[order].reset_index(drop=True)
        rows["sequence_id"] = np.repeat(np.arange(len(bins)), [len(items) for items in bins]) + (int(rows["pack_group"].iloc[0]) << 32)
        rows["offset"] = [before for items in bins for before in accumulate((sizes[item] for item in items[:-1]), initial=0)]
        return rows.drop(columns="pack_group")

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema) + ", sequence_id long, offset long"
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(packed, schema)
