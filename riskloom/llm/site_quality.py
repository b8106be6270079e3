"""Document quality from a text classifier and from the sites that documents come from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.quality_rules import with_measures
from riskloom.llm.storage import broadcast_if_small, store

#: What the text classifier sees: shares of faults, and the length.
SIGNALS = {
    "repeats": "n_repeat_words / nullif(n_words, 0)",
    "same_words": "1 - n_distinct / nullif(n_words, 0)",
    "symbols": "n_symbols / nullif(n_words, 0)",
    "dup_lines": "n_dup_lines / nullif(n_lines, 0)",
    "capitals": "n_capitals / nullif(word_chars, 0)",
    "signs": "n_exclamations / nullif(n_words, 0)",
    "length": "ln(1 + n_words) / 10",
}


def fit_logistic(signals: np.ndarray, labels: np.ndarray, penalty: float = 0.01, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with the intercept first, by damped Newton steps."""
    inputs = np.column_stack((np.ones(len(signals)), signals))
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - penalty * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _logit(share: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.ln(bounded / (1 - bounded))


def shrunk_means(df: DataFrame, keys: list[str], prior: str, value: str, name: str) -> DataFrame:
    """Mean of value per group, shrunk towards the group's prior by empirical Bayes.

    How strongly follows from the data: the variance within groups over the variance
    between groups is the number of rows at which a group counts as much as its prior.
    """
    groups = store(df.groupBy(*keys).agg(F.count("*").alias("rows"), F.avg(value).alias("mean"), F.var_pop(value).alias("spread"), F.first(prior).alias("prior")))
    total = groups.agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("groups"),
        F.sum(F.col("rows") * F.col("spread")).alias("within"),
        F.sum(F.col("rows") * F.pow(F.col("mean") - F.col("prior"), 2)).alias("between"),
    ).first()
    within = (total.within or 0.0) / max(1, (total.rows or 0) - total.groups)
    between = max(1e-9, ((total.between or 0.0) - total.groups * within) / max(1, total.rows or 0))
    strength = within / between
    return groups.select(*keys, ((F.col("rows") * F.col("mean") + strength * F.col("prior")) / (F.col("rows") + strength)).alias(name))


def rate_documents(docs: DataFrame, labels: DataFrame, host: str, path: str, sample_rows: int = 20_000) -> DataFrame:
    """Probability that each document is good, from its text, its host and its path there.

    The text classifier is fitted on at most sample_rows labelled documents (those whose
    ids have the smallest hashes). Its probabilities are averaged over each host and each
    path of a host. A host's mean is shrunk towards the mean of all documents and a path's
    towards its host's, so sparse sites say little. The path's log-odds beyond the overall
    ones are added to the document's own.

    docs has doc_id, text and the columns named by host and path (null is a site like any
    other), labels doc_id and quality (0 or 1). Returns per row of docs doc_id, evidence,
    host_quality, path_quality and quality. Without labels evidence is one half for all.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    signals = [F.least(F.lit(1.0), F.coalesce(F.expr(share), F.lit(0.0))).alias(name) for name, share in SIGNALS.items()]
    measured = store(with_measures(texts).select("doc_id", "host", "path", *signals))
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = np.array(measured.join(sample, "doc_id").select("label", *SIGNALS).collect(), float).reshape(-1, len(SIGNALS) + 1)
    intercept, *weights = fit_logistic(rows[:, 1:], rows[:, 0]).tolist()
    odds = F.lit(intercept)
    for name, weight in zip(SIGNALS, weights, strict=True):
        odds += F.col(name) * weight
    rated = measured.select("doc_id", "host", "path", (1 / (1 + F.exp(-odds))).alias("evidence"))
    overall = rated.agg(F.avg("evidence")).first()[0] or 0.5
    hosts = store(shrunk_means(rated.withColumn("overall", F.lit(overall)), ["host"], "overall", "evidence", "host_quality"))
    by_host = rated.join(broadcast_if_small(hosts, 100), "host")
    paths = store(shrunk_means(by_host, ["host", "path"], "host_quality", "evidence", "path_quality"))
    joined = by_host.join(broadcast_if_small(paths, 150), ["host", "path"])
    quality = 1 / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("path_quality")) - _logit(F.lit(overall)))))
    return joined.select("doc_id", "evidence", "host_quality", "path_quality", quality.alias("quality"))
