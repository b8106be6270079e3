"""Topic model: non-negative matrix factorisation of the TF-IDF matrix.

``X ~ W H`` with documents x k weights ``W`` and k x terms weights ``H``,
minimising the squared Frobenius error by alternating non-negative least
squares.  Documents never leave their partitions: in each pass every task
solves its documents' rows of ``W`` for the broadcast ``H`` (an accelerated
projected-gradient NNLS on k unknowns per document) and emits only partial
sums of ``W'X`` and ``W'W``.  Spark adds those up (one row per vocabulary
term, at most the vocabulary cap), and the driver solves the k x terms
update of ``H``.  The driver therefore only ever holds model-sized arrays.
The document matrix is checkpointed (or persisted when no checkpoint folder
is configured) before iterating, so a lost executor recomputes one cached
partition, not the text pipeline.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_WEIGHTS_SCHEMA = "complaint_id string, weights array<double>"


def document_matrix(weights: DataFrame) -> DataFrame:
    """One row per document: ``(complaint_id, idx array<int>, val array<double>)``.

    A row holds at most one entry per vocabulary term.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("term_index").alias("i"), F.col("weight").alias("v"))))
    return weights.groupBy("complaint_id").agg(entries.alias("_e")).select(
        "complaint_id", F.col("_e.i").alias("idx"), F.col("_e.v").alias("val")
    )


def _flatten(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) triplets of a batch of sparse rows, read zero-copy from Arrow."""
    idx = batch.column(batch.schema.get_field_index("idx"))
    val = batch.column(batch.schema.get_field_index("val"))
    offsets = idx.offsets.to_numpy()
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(batch.num_rows), lengths)
    cols = idx.values.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    vals = val.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    start, end = offsets[0], offsets[-1]
    return rows, cols[start:end] if len(cols) != end - start else cols, vals[start:end] if len(vals) != end - start else vals


def nnls_rows(b: np.ndarray, gram: np.ndarray, iters: int = 60, start: np.ndarray | None = None) -> np.ndarray:
    """Row-wise non-negative least squares: argmin over x >= 0 of x G x'/2 - b x' per row of ``b``.

    Accelerated projected gradient (FISTA) with step 1/L, L the largest
    eigenvalue of ``gram``; vectorised over all rows.
    """
    lipschitz = float(np.linalg.eigvalsh(gram).max()) if gram.size else 0.0
    if lipschitz <= 0:
        return np.zeros_like(b)
    x = np.maximum(b, 0.0) / lipschitz if start is None else start.copy()
    y = x.copy()
    t = 1.0
    for _ in range(iters):
        x_next = np.maximum(y - (y @ gram - b) / lipschitz, 0.0)
        t_next = (1.0 + np.sqrt(1.0 + 4.0 * t * t)) / 2.0
        y = x_next + ((t - 1.0) / t_next) * (x_next - x)
        x, t = x_next, t_next
    return x


def _solve_batch(batch: pa.RecordBatch, h: np.ndarray, gram: np.ndarray, iters: int) -> tuple[np.ndarray, tuple]:
    """Topic weights of a batch of documents, and its entries; products are summed topic by topic over the sparse entries."""
    rows, cols, vals = _flatten(batch)
    xh = np.empty((batch.num_rows, h.shape[0]))
    for i, topic in enumerate(h):
        xh[:, i] = np.bincount(rows, topic[cols] * vals, minlength=batch.num_rows)
    return nnls_rows(xh, gram, iters), (rows, cols, vals)


@dataclass
class TopicModel:
    """A fitted topic model: the vocabulary (term, df, idf, term_index) and ``H`` (k x terms)."""

    vocabulary: DataFrame
    components: np.ndarray
    n_docs: int
    losses: list

    @property
    def k(self) -> int:
        return int(self.components.shape[0])

    def topic_terms(self) -> DataFrame:
        """``(topic_id, term, weight)`` for every non-zero component weight."""
        spark = self.vocabulary.sparkSession
        h = self.components
        topic, index = np.nonzero(h)
        pdf = pd.DataFrame({"topic_id": topic.astype("int32"), "term_index": index.astype("int32"), "weight": h[topic, index]})
        weights = spark.createDataFrame(pdf, "topic_id int, term_index int, weight double")
        return weights.join(F.broadcast(self.vocabulary.select("term_index", "term")), "term_index").select(
            "topic_id", "term", "weight"
        )

    def transform(self, matrix: DataFrame, iters: int = 200) -> DataFrame:
        """Per-document topic weights ``(complaint_id, weights)`` for a document matrix."""
        spark = matrix.sparkSession
        h_b = spark.sparkContext.broadcast(self.components)

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hv = h_b.value
            g = hv @ hv.T
            for batch in batches:
                w, _ = _solve_batch(batch, hv, g, iters)
                weights = pa.FixedSizeListArray.from_arrays(pa.array(w.ravel(), pa.float64()), hv.shape[0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(batch.schema.get_field_index("complaint_id")), weights.cast(pa.list_(pa.float64()))],
                    names=["complaint_id", "weights"],
                )

        return matrix.mapInArrow(solve, DOC_WEIGHTS_SCHEMA)

    def save(self, path: str) -> None:
        """Store the vocabulary and components as Parquet below ``path`` (which must not exist yet)."""
        self.vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")
        self.topic_terms().write.mode("errorifexists").parquet(f"{path}/components")
        spark = self.vocabulary.sparkSession
        meta = json.dumps({"n_docs": self.n_docs, "k": self.k, "losses": self.losses})
        spark.createDataFrame([(meta,)], "meta string").write.mode("errorifexists").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        n_terms = vocabulary.count()
        comps = (
            spark.read.parquet(f"{path}/components")
            .join(vocabulary.select("term", "term_index"), "term")
            .select("topic_id", "term_index", "weight")
            .toPandas()
        )
        h = np.zeros((meta["k"], n_terms))
        h[comps["topic_id"].to_numpy(), comps["term_index"].to_numpy()] = comps["weight"].to_numpy()
        return cls(vocabulary, h, meta["n_docs"], meta["losses"])


def cut_lineage(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Keep ``df`` for several readers.

    By default it is persisted in memory and on disk: a lost executor's
    partitions are recomputed from a short, fixed lineage.  With
    ``reliable`` it is checkpointed to ``spark.checkpoint.dir`` (shared
    storage), which cuts the lineage outright; without that setting it falls
    back to persisting.
    """
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if reliable and folder:
        spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fit_topics(
    weights: DataFrame,
    vocabulary: DataFrame,
    k: int = 6,
    max_iter: int = 400,
    tol: float = 1e-4,
    seed: int = 42,
    inner_iters: int = 60,
) -> TopicModel:
    """Fit ``k`` non-negative topics to TF-IDF ``weights`` (complaint_id, term_index, weight)."""
    matrix = cut_lineage(document_matrix(weights))
    model = fit_matrix(matrix, vocabulary, k, max_iter, tol, seed, inner_iters)
    matrix.unpersist()
    return model


def fit_matrix(
    matrix: DataFrame,
    vocabulary: DataFrame,
    k: int = 6,
    max_iter: int = 400,
    tol: float = 1e-4,
    seed: int = 42,
    inner_iters: int = 60,
) -> TopicModel:
    """Fit ``k`` non-negative topics to a document matrix, which each pass reads: keep it stored."""
    spark = matrix.sparkSession
    n_terms = vocabulary.count()
    n_docs = matrix.count()
    rng = np.random.default_rng(seed)
    scale = np.sqrt(1.0 / max(k * max(n_terms, 1), 1))
    h = np.abs(rng.standard_normal((k, n_terms))) * scale + 1e-12
    losses: list[float] = []
    part_schema = T.StructType(
        [T.StructField("j", T.IntegerType())] + [T.StructField(f"c{i}", T.DoubleType()) for i in range(k)]
    )
    # Rows with j < 0 carry W'W (row -1 - i) and the squared norm of X (row -k - 1).
    for _ in range(max_iter if n_terms and n_docs else 0):
        h_b = spark.sparkContext.broadcast(h)

        def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hv = h_b.value
            g = hv @ hv.T
            kk = hv.shape[0]
            wtx = np.zeros((kk, hv.shape[1]))
            wtw = np.zeros((kk, kk))
            xnorm = 0.0
            for batch in batches:
                w, (rows, cols, vals) = _solve_batch(batch, hv, g, inner_iters)
                for i in range(kk):
                    wtx[i] += np.bincount(cols, w[rows, i] * vals, minlength=hv.shape[1])
                xnorm += float(vals @ vals)
                wtw += w.T @ w
            used = np.nonzero(wtx.any(axis=0))[0]
            j = np.concatenate([used, np.arange(-1, -kk - 2, -1)]).astype(np.int32)
            columns = [pa.array(j)]
            for i in range(kk):
                tail = np.append(wtw[:, i], xnorm if i == 0 else 0.0)
                columns.append(pa.array(np.concatenate([wtx[i, used], tail]), pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, names=["j"] + [f"c{i}" for i in range(kk)])

        sums = (
            matrix.mapInArrow(partials, part_schema)
            .groupBy("j")
            .agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in range(k)])
            .toPandas()
        )
        h_b.unpersist()
        wtx = np.zeros((k, n_terms))
        terms = sums[sums["j"] >= 0]
        wtx[:, terms["j"].to_numpy()] = terms[[f"c{i}" for i in range(k)]].to_numpy().T
        gram_rows = sums[(sums["j"] < 0) & (sums["j"] >= -k)].sort_values("j", ascending=False)
        wtw = gram_rows[[f"c{i}" for i in range(k)]].to_numpy()
        xnorm = float(sums.loc[sums["j"] == -k - 1, "c0"].sum())
        loss = xnorm - 2.0 * float((wtx * h).sum()) + float((wtw * (h @ h.T)).sum())
        losses.append(max(loss, 0.0))
        h = nnls_rows(wtx.T, wtw, inner_iters * 2, start=h.T).T
        if len(losses) > 1 and abs(losses[-2] - losses[-1]) <= tol * max(losses[0], 1e-12):
            break
    return TopicModel(vocabulary, h, int(n_docs), losses)


def topic_keywords(topic_terms: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` heaviest terms per topic, heaviest first (ties by term), joined by ', '."""
    ranked = topic_terms.filter(F.col("weight").isNotNull()).select(
        "topic_id",
        "term",
        F.row_number().over(Window.partitionBy("topic_id").orderBy(F.col("weight").desc(), "term")).alias("_r"),
    )
    top = ranked.filter(F.col("_r") <= n)
    ordered = F.array_sort(F.collect_list(F.struct("_r", "term")))
    return top.groupBy("topic_id").agg(F.array_join(F.transform(ordered, lambda s: s["term"]), ", ").alias("topic_keywords"))


def assign_topics(doc_weights: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Dominant topic per document (first position wins ties; all zeros give 0) and its name.

    ``names`` is ``(topic_id, topic_name)``, at most one row per topic.
    """
    w = F.col("weights")
    topic = (F.array_position(w, F.array_max(w)) - 1).cast("int")
    out = doc_weights.select("complaint_id", F.coalesce(topic, F.lit(0)).alias("topic_id"))
    if names is None:
        return out.withColumn("topic_name", F.lit(None).cast("string"))
    return out.join(F.broadcast(names.select("topic_id", "topic_name")), "topic_id", "left").select(
        "complaint_id", "topic_id", "topic_name"
    )


def topic_summary(features: DataFrame) -> DataFrame:
    """Per (topic_id, topic_name, topic_keywords): distinct complaints, mean sentiment, urgent count."""
    return (
        features.groupBy("topic_id", "topic_name", "topic_keywords")
        .agg(
            F.count_distinct("complaint_id").alias("complaint_count"),
            F.avg("sentiment_score").alias("avg_sentiment_score"),
            F.coalesce(F.sum("urgency_flag"), F.lit(0)).cast("long").alias("urgent_complaints"),
        )
        .orderBy(F.col("complaint_count").desc())
    )


def topic_validation(features: DataFrame) -> DataFrame:
    """Per topic name: rows, mean sentiment rounded to 4 places and urgent count."""
    from riskloom.functions import round_half_away

    return (
        features.groupBy("topic_name")
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.avg("sentiment_score").alias("_avg"),
            F.sum("urgency_flag").cast("long").alias("urgent_complaints"),
        )
        .select("topic_name", "complaint_count", round_half_away("_avg", 4).alias("avg_sentiment"), "urgent_complaints")
        .orderBy(F.col("complaint_count").desc())
    )


def names_frame(spark: SparkSession, names: Mapping[int, str] | Sequence[str]) -> DataFrame:
    """A ``(topic_id, topic_name)`` frame from a mapping or a list indexed by topic ID."""
    items = names.items() if isinstance(names, Mapping) else enumerate(names)
    return spark.createDataFrame([(int(i), str(n)) for i, n in items], "topic_id int, topic_name string")
