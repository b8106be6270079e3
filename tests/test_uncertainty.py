import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import marts, uncertainty
from riskloom.plans.warehouse import SCORED, enriched_complaints


def _complaints(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["Alpha", "alpha", "Beta", "Gamma", "Delta"][: 2 + i % 4]), draw.choice("abcdef"), draw.choice("uvw"), draw.choice(["NY", "CA", None]), int(draw.random() < 0.2)) for i in range(300)]
    rows += [("Once", None, None, None, 1), (None, "a", "u", "NY", 0)]
    docs = spark.createDataFrame(rows, "company string, product string, issue string, state string, untimely_response_flag int")
    return rows, docs.selectExpr("*", "1 - untimely_response_flag AS timely_response_flag", "CAST(null AS string) AS sub_product", "CAST(null AS string) AS sub_issue")


def _scores(rows, times):
    """Scores of one redraw: rows count as often as times says."""
    cards = {}
    for (company, product, issue, state, untimely), count in zip(rows, times, strict=True):
        if company and count:
            card = cards.setdefault(company.lower(), [0, set(), set(), set(), 0])
            card[0] += count
            card[4] += count * untimely
            for values, value in zip(card[1:4], (product, issue, state or "UNKNOWN"), strict=True):
                values |= {value} - {None}
    parts = {name: (card[0], *map(len, card[1:4]), 100 * card[4] / card[0]) for name, card in cards.items()}
    low, high = np.min(list(parts.values()), axis=0), np.max(list(parts.values()), axis=0)
    scaled = {name: np.where(high > low, (np.array(part) - low) / np.where(high > low, high - low, 1), 0) for name, part in parts.items()}
    return {name: 100 * float(part @ [0.45, 0.15, 0.2, 0.1, 0.1]) for name, part in scaled.items()}


def test_intervals_hold_the_stated_share_of_redraws(spark):
    rows, complaints = _complaints(spark)
    draw = np.random.default_rng(3)
    names = ["alpha", "beta", "gamma", "delta", "once"]
    truth = []
    for _ in range(4000):
        scores = _scores(rows, draw.poisson(1, len(rows)).tolist())
        truth.append([scores.get(name, 0.0) for name in names])
    truth = np.array(truth)
    ranks = 1 + (truth[:, None, :] > truth[:, :, None] + 0.005).sum(axis=2)
    found = {r.company_name.lower(): r for r in uncertainty.risk_score_intervals(complaints).collect()}
    assert sorted(found) == sorted(names)
    exact = _scores(rows, [1] * len(rows))
    for at, name in enumerate(names):
        row = found[name]
        assert row.risk_score == pytest.approx(exact[name], abs=0.02)
        assert row.risk_rank == 1 + sum(other > exact[name] + 0.005 for other in exact.values())
        for low, high, values in ((row.score_low, row.score_high, truth[:, at]), (row.rank_low, row.rank_high, ranks[:, at])):
            assert np.quantile(values, 0.005) - 0.02 <= low <= np.quantile(values, 0.06) + 0.02
            assert np.quantile(values, 0.94) - 0.02 <= high <= np.quantile(values, 0.995) + 0.02


def test_order_and_partitioning_do_not_matter(spark, data_root):
    complaints = enriched_complaints(spark, f"{data_root}/sf0.001", *SCORED)
    first = uncertainty.risk_score_intervals(complaints, redraws=20).collect()
    again = uncertainty.risk_score_intervals(complaints.repartition(13).orderBy(F.rand(5)), redraws=20).collect()
    assert sorted(first) == sorted(again)
    scores = {r.company_key: r.risk_score for r in marts.company_risk_score(marts.company_risk_from_complaints(complaints)).collect()}
    assert {r.company_key: r.risk_score for r in first} == scores
    assert uncertainty.risk_score_intervals(complaints.limit(0)).count() == 0
