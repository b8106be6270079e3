import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from riskloom.operators.level_shifts import cut_levels, volume_level_shifts

MONDAY = date(2025, 1, 6)


def _all_cuts(start, weeks):
    if start == weeks:
        yield []
    for end in range(start + 4, weeks + 1):
        for rest in _all_cuts(end, weeks):
            yield [start, *rest]


def _cost(counts, starts):
    total = 0.0
    for start, end in zip(starts, [*starts[1:], len(counts)], strict=True):
        held = sum(counts[start:end])
        total += 3 * math.log(len(counts)) - (held * math.log(held / (end - start)) if held else 0)
    return total


def test_cuts_equal_the_best_of_all_cuts():
    draw = random.Random(1)
    rows = [[draw.choice([0, 1, 9, 40]) if draw.random() < 0.3 else level for level in draw.choices([0, 3, 30], k=3) for _ in range(6)] for _ in range(60)]
    rows += [[5] * 18, [0] * 9 + [20] * 9, [50] * 5 + [0] * 8 + [50] * 5, [0] * 17 + [1]]
    rows = [row for row in rows if any(row)]
    for row, found in zip(rows, cut_levels(np.array(rows)), strict=True):
        costs = [(round(_cost(row, starts), 7), len(starts), starts) for starts in _all_cuts(0, 18)]
        assert found == min(costs)[2]


def _received(spark, weekly):
    """One row per complaint; weekly holds counts per company from MONDAY on."""
    rows = [(MONDAY + timedelta(7 * week + i % 7), company, None) for company, counts in weekly.items() for week, count in enumerate(counts) for i in range(count)]
    return spark.createDataFrame(rows, "received_date date, company string, product string")


def test_planted_shifts_are_found_and_even_series_stay_whole(spark):
    shifted = [10] * 12 + [40] * 10 + [0] * 8
    edges = spark.createDataFrame([(MONDAY - timedelta(1), "Edge", None), (MONDAY + timedelta(7 * 30), "Edge", "Card")], "received_date date, company string, product string")
    found = volume_level_shifts(_received(spark, {"Firm": shifted, "FIRM": [0] * 30, "Even": [7] * 30}).unionByName(edges)).collect()
    got = {(r.entity_type, r.entity, r.segment_number): tuple(r)[3:] for r in found}

    def week(number):
        return MONDAY + timedelta(7 * number)

    assert got == {  # complaints before the first and after the last whole week do not count
        ("company", "firm", 1): (week(0), week(11), 120, 10.0, None),
        ("company", "firm", 2): (week(12), week(21), 400, 40.0, pytest.approx(300)),
        ("company", "firm", 3): (week(22), week(29), 0, 0.0, pytest.approx(-100)),
        ("company", "even", 1): (week(0), week(29), 210, 7.0, None),
    }


def test_short_and_empty_histories_have_no_segments(spark):
    assert volume_level_shifts(_received(spark, {"Firm": [3, 3, 3]})).count() == 0
    assert volume_level_shifts(_received(spark, {"Firm": []})).count() == 0
