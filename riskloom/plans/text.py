"""Text-feature jobs: narratives to sentiment, urgency, TF-IDF topics and the feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import month_start, parse_day
from riskloom.operators import marts, reports, star, text, topics
from riskloom.operators.staging import coerce_feature_types, stage_text_features
from riskloom.plans.warehouse import current_complaints_table, enriched_complaints
from riskloom.session import output_root, read_table

FEATURE_COLUMNS = [
    "complaint_id",
    "date_received",
    "month_start_date",
    "company",
    "product",
    "state",
    "sentiment_score",
    "sentiment_label",
    "topic_id",
    "topic_name",
    "topic_keywords",
    "urgency_flag",
    "urgency_reason",
    "narrative_word_count",
]


def cleaned_documents(narratives: DataFrame, *columns: str | Column, min_chars: int = 20) -> DataFrame:
    """ID, cleaned text and the given columns of narratives that keep at least ``min_chars`` characters."""
    return narratives.select("complaint_id", text.cleaned_once(), *columns).filter(F.length("cleaned") >= min_chars)


def scored_documents(current: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Cleaned narratives with word count, sentiment and urgency, all worked out where a narrative lies."""
    narratives = text.select_narratives(current)
    flag, reason = text.urgency_columns("narrative")
    details = ["date_received", "company", "product", "state"]
    cleaned = cleaned_documents(narratives, "narrative", *details, flag.alias("urgency_flag"), reason.alias("urgency_reason"))
    counted = cleaned.withColumn("narrative_word_count", F.size(F.split("cleaned", " ")).cast("int"))
    return text.with_sentiment(counted, lexicon)


@dataclass
class TopicRun:
    """A topic model fitted to documents: their topic weights, and the term weights it was fitted to."""

    model: topics.TopicModel
    keywords: DataFrame
    doc_weights: DataFrame
    weights: DataFrame
    cached: list

    def release(self) -> None:
        """Drop the intermediate results kept for this run, once its outputs are stored."""
        for df in self.cached:
            df.unpersist()


def fit_document_topics(docs: DataFrame, stop_words: DataFrame, k: int = 6, max_iter: int = 400, seed: int = 42) -> TopicRun:
    """Fit topics to the TF-IDF weights of ``docs`` (complaint_id, cleaned).

    Documents without a vocabulary term have a weight of zero for every topic.
    """
    vocabulary = text.fit_vocabulary(docs, stop_words)
    matrix = topics.cut_lineage(text.tfidf_matrix(docs, stop_words, vocabulary))
    model = topics.fit_matrix(matrix, vocabulary, k=k, max_iter=max_iter, seed=seed)
    doc_weights = every_document(docs, model.transform(matrix), model.k)
    weights = text.term_weights(matrix, vocabulary)
    return TopicRun(model, topics.topic_keywords(model.topic_terms()), doc_weights, weights, [vocabulary, matrix])


def every_document(docs: DataFrame, doc_weights: DataFrame, k: int) -> DataFrame:
    """One row of k topic weights per document, all zero for those that doc_weights lacks."""
    zeros = F.array_repeat(F.lit(0.0), k)
    return docs.select("complaint_id").join(doc_weights, "complaint_id", "left").select("complaint_id", F.coalesce("weights", zeros).alias("weights"))


@dataclass
class TextFeatureRun(TopicRun):
    features: DataFrame


def text_features(
    current: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    k: int = 6,
    topic_names: Mapping[int, str] | Sequence[str] | None = None,
    max_iter: int = 400,
    seed: int = 42,
) -> TextFeatureRun:
    """The text-feature table and the fitted topic model.

    Topic names default to each topic's keywords, since topic IDs of a new
    fit carry no fixed meaning.  Documents without vocabulary terms get topic 0,
    and a topic without a name is called by its number.
    """
    docs = topics.cut_lineage(scored_documents(current, lexicon))
    run = fit_document_topics(docs, stop_words, k, max_iter, seed)
    if topic_names is None:
        names = run.keywords.select("topic_id", F.col("topic_keywords").alias("topic_name"))
    else:
        names = topics.names_frame(current.sparkSession, topic_names)
    assigned = topics.assign_topics(run.doc_weights).select("complaint_id", F.col("topic_id").alias("assigned"))
    features = (
        docs.join(assigned, "complaint_id", "left")
        .withColumn("topic_id", F.coalesce("assigned", F.lit(0)))
        .join(F.broadcast(run.keywords), "topic_id", "left")
        .join(F.broadcast(names), "topic_id", "left")
        .select(
            "complaint_id",
            parse_day("date_received").alias("date_received"),
            month_start(parse_day("date_received")).alias("month_start_date"),
            "company",
            "product",
            "state",
            "sentiment_score",
            "sentiment_label",
            "topic_id",
            F.coalesce("topic_name", F.concat(F.lit("topic "), "topic_id")).alias("topic_name"),
            "topic_keywords",
            "urgency_flag",
            "urgency_reason",
            "narrative_word_count",
        )
    )
    return TextFeatureRun(run.model, run.keywords, run.doc_weights, run.weights, [docs, *run.cached], features)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        current_complaints_table(spark, data_dir),
        read_table(spark, data_dir, "sentiment_lexicon"),
        read_table(spark, data_dir, "stop_words"),
    )


def select_narratives_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.select_narratives(current_complaints_table(spark, data_dir))


def clean_narratives_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.clean_narratives(select_narratives_table(spark, data_dir))


def narrative_word_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.narrative_word_counts(clean_narratives_table(spark, data_dir))


def sentiment_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    narratives = select_narratives_table(spark, data_dir)
    scored = text.score_sentiment(narratives, read_table(spark, data_dir, "sentiment_lexicon"))
    return scored.select("complaint_id", "sentiment_score")


def sentiment_labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = sentiment_scores_table(spark, data_dir)
    return scores.select("complaint_id", "sentiment_score", text.sentiment_label("sentiment_score").alias("sentiment_label"))


def detect_urgency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.detect_urgency(select_narratives_table(spark, data_dir))


def tfidf_weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = topics.cut_lineage(narrative_word_counts_table(spark, data_dir))
    _, weights = text.tfidf(docs.select("complaint_id", "cleaned"), read_table(spark, data_dir, "stop_words"))
    return weights.select("complaint_id", "term", "weight")


def _fitted(spark: SparkSession, data_dir: str) -> TextFeatureRun:
    current, lexicon, stop_words = _inputs(spark, data_dir)
    return text_features(current, lexicon, stop_words)


def _topics(spark: SparkSession, data_dir: str) -> TopicRun:
    """Topics of the current narratives; reads the feed and the stop words only."""
    docs = topics.cut_lineage(cleaned_documents(select_narratives_table(spark, data_dir)))
    run = fit_document_topics(docs, read_table(spark, data_dir, "stop_words"))
    run.cached.append(docs)
    return run


def fit_topics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both weight tables of the fitted model: per topic each term's weight, and each document's.

    A row has either a term or a complaint_id; zero weights are left out.
    """
    run = _topics(spark, data_dir)
    terms = run.model.topic_terms().select("topic_id", "term", F.lit(None).cast("string").alias("complaint_id"), "weight")
    weights = run.doc_weights.select("complaint_id", F.posexplode("weights").alias("topic_id", "weight")).filter("weight > 0")
    return terms.unionByName(weights.select("topic_id", F.lit(None).cast("string").alias("term"), "complaint_id", "weight"))


def topic_keywords_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _topics(spark, data_dir).keywords


def assign_topics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _topics(spark, data_dir)
    names = run.keywords.select("topic_id", F.col("topic_keywords").alias("topic_name"))
    return topics.assign_topics(run.doc_weights, names)


def build_text_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted(spark, data_dir).features


def write_topic_summary(features: DataFrame, root: str) -> DataFrame:
    """Publish the per-topic summary as a headered CSV file (table ``topic_summary``) and return it."""
    from riskloom.sources.publish import publish

    summary = topics.topic_summary(features)
    return publish(summary.coalesce(1), root, "topic_summary", fmt="csv")


def topic_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_text_features_table(spark, data_dir)
    return write_topic_summary(features, output_root(spark))


def loaded_features(spark: SparkSession, data_dir: str, loaded_at: str = "2026-01-05 00:00:00") -> DataFrame:
    """Typed feature rows as the feature load produces them."""
    features = build_text_features_table(spark, data_dir)
    return features.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))


def topic_validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.topic_validation(loaded_features(spark, data_dir))


def stage_text_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_text_features(loaded_features(spark, data_dir))


def complaint_text_mart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_text_features(loaded_features(spark, data_dir))
    fact = star.fct_complaints(enriched_complaints(spark, data_dir))
    return marts.complaint_text_mart(staged, fact)


def narrative_trends_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.narrative_trends(complaint_text_mart_table(spark, data_dir))


def apply_topic_model(model: topics.TopicModel, docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Score new cleaned documents ``(complaint_id, cleaned)`` against a fitted model.

    Uses the model's vocabulary and IDF (no refit).  Documents with no known
    term get all-zero weights and topic 0.
    """
    matrix = text.tfidf_matrix(docs, stop_words, model.vocabulary)
    scored = every_document(docs, model.transform(matrix), model.k)
    return topics.assign_topics(scored).select("complaint_id", "topic_id").join(scored, "complaint_id")


def apply_topic_model_table(spark: SparkSession, data_dir: str, cutoff: date | str = "2025-10-01") -> DataFrame:
    """Fit on complaints first published before ``cutoff``; score those first published on or after it."""
    current, stop_words = current_complaints_table(spark, data_dir), read_table(spark, data_dir, "stop_words")
    feed = read_table(spark, data_dir, "complaint_feed")
    from riskloom.operators.extract import drop_blank_ids

    first_seen = drop_blank_ids(feed).groupBy("complaint_id").agg(F.min("published_at").alias("_first"))
    cut = F.lit(str(cutoff)).cast("timestamp")
    dated = current.join(first_seen, "complaint_id")
    old = dated.filter(F.col("_first") < cut).drop("_first")
    new = dated.filter(F.col("_first") >= cut).drop("_first")
    run = fit_document_topics(topics.cut_lineage(cleaned_documents(text.select_narratives(old))), stop_words)
    new_docs = cleaned_documents(text.select_narratives(new))
    return apply_topic_model(run.model, new_docs, stop_words).select("complaint_id", "topic_id", "weights")


def require_feature_audit(features: DataFrame) -> None:
    """Gate a feature load: unique, non-empty IDs and no NULL label or topic name."""
    from riskloom.operators.quality import AuditFailed, require_key_audit

    require_key_audit(features, "complaint_id")
    missing = features.agg(
        F.count_if(F.col("sentiment_label").isNull()).alias("label"), F.count_if(F.col("topic_name").isNull()).alias("topic")
    ).first()
    if missing["label"] or missing["topic"]:
        raise AuditFailed(f"feature audit failed: {missing['label']} NULL labels, {missing['topic']} NULL topic names")


def load_text_features(landed: DataFrame, root: str, loaded_at: str) -> DataFrame:
    """Type a landed all-text feature file, audit it, and replace the feature table.

    The audit runs before the write and on the written version; the new
    version is committed only when both pass.
    """
    from riskloom.sources.publish import publish

    typed = coerce_feature_types(landed, loaded_at)
    require_feature_audit(typed)
    return publish(typed, root, "text_features_loaded", audit=require_feature_audit)
