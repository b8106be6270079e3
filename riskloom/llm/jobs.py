"""Corpus jobs over stored tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import alignment, credentials, decontamination, language, licenses, negatives, packing, personal_data, quality_rules, sharding, simhash, site_quality, tokens
from riskloom.llm.spans import count_kind, listed
from riskloom.llm.storage import store
from riskloom.session import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 512
SHARDS = 16
#: Sample text per language: this many texts, this many characters of each.
LANGUAGE_SAMPLE = (200, 1000)
#: A text is rejected if its best language saves less than this share over the second best. On labelled
#: texts outside the sample, fewer than one correct prediction in a hundred falls below it.
LANGUAGE_MARGIN = 0.01


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Token pieces of docs, each with its place in a training sequence and a checksum of its ids."""
    pieces = tokens.encode_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces = store(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack_sequences(pieces, SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 1024 tokens as the search finds."""
    return packed_sequences(read_table(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and whether and where it exceeds 512 tokens."""
    counted = tokens.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(), TOKEN_LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: str) -> Column:
    """One document in four is kept from training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    samples = language.sample_texts(docs.where(~held_out("doc_id")), *LANGUAGE_SAMPLE)
    found = language.identify_language(docs.select("doc_id", "text"), samples, LANGUAGE_MARGIN)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, places and a checksum of the places of self-evident ones."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    strong = list(credentials.STRONG)
    return found.select(
        "doc_id",
        *[count_kind("spans", kind).alias(f"n_{kind}") for kind in strong],
        F.sha2(listed("spans", strong, kind_first=False), 256).alias("base_sha256"),
        listed("spans", credentials.KINDS, kind_first=False).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 16, and among 17."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.place_documents(read_table(spark, data_dir, "documents"), tree, sharding.add_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, places and a checksum of the places of whole entities."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    entities = list(personal_data.PATTERNS)
    return found.select(
        "doc_id",
        *[count_kind("spans", kind).alias(f"n_{kind}") for kind in entities],
        F.sha2(listed("spans", entities, kind_first=True), 256).alias("base_sha256"),
        listed("spans", personal_data.KINDS, kind_first=True).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every text, and whether it is kept: long and varied enough, and more probably good than not."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_quality(store(quality_rules.with_measures(docs).drop("text")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.MEASURES, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", "votes")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_shingles", "n_shared", "containment")


def site_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its source; the languages of a source are its paths."""
    rated = site_quality.rate_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), host="source", path="lang")
    return rated.withColumn("kept", F.col("quality") >= 0.5)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh row gets the next label, as labels in use disagree with the vectors at times."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary line up with those of a piece vocabulary in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", checksum)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or grants, and the places of three common phrases about rights."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("found", lambda place: place["phrase"])
    starts = F.transform(phrases, lambda place: place["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda place: place["certainty"])), F.lit(0.0)).alias("score"),
    )
