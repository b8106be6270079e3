"""Company entities: different spellings of one company's name, linked by the words they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.topics import cut_lineage


def _weight(words: str | Column) -> Column:
    """Summed weight of an array of (weight, word)."""
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"])


def match_names(names: DataFrame, similarity: float) -> DataFrame:
    """Pairs a, b of ids whose words weigh at least similarity of the words of either.

    names has id (long) and words, arrays of distinct (weight, word), heaviest first.
    Two such names share one of the heaviest words that make up all but similarity of
    a name's weight, so only names that meet in one of these are compared; words that
    many names have weigh little and rarely bring any together.
    """
    total = F.col("total")
    before = F.col("before")
    parts = names.withColumn("total", _weight("words")).select("id", "words", "total", F.posexplode("words").alias("place", "word"))
    parts = parts.withColumn("before", _weight(F.slice("words", F.lit(1), F.col("place"))))
    leading = cut_lineage(parts.where(total - before >= similarity * total * (1 - 1e-9)).select("id", F.col("word.word").alias("key"), "words", "total"))
    left, right = (leading.select(*[F.col(name).alias(f"{name}_{side}") for name in leading.columns]) for side in "ab")
    pairs = left.join(right, (F.col("key_a") == F.col("key_b")) & (F.col("id_a") < F.col("id_b")))
    shared = _weight(F.array_intersect("words_a", "words_b"))
    alike = shared >= similarity * (F.col("total_a") + F.col("total_b") - shared)
    return pairs.where(alike).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each linked id reaches.

    Every pass takes over the smallest root among an id's neighbours and then that root's
    own root, so the number of passes grows with the logarithm of the longest chain.
    """
    both = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), reliable=True)
    roots = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("root")), reliable=True)
    while True:
        near = both.join(roots, both["b"] == roots["id"]).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(near, roots["id"] == near["a"]).select("id", F.least("root", "near").alias("old"))
        hop = roots.select(F.col("id").alias("hop_id"), F.col("root").alias("hop"))
        joined = nearer.join(hop, nearer["old"] == hop["hop_id"], "left").select("id", F.least("old", "hop").alias("root"))
        updated = cut_lineage(joined, reliable=True)
        if updated.join(roots.withColumnRenamed("root", "before"), "id").where("root <> before").isEmpty():
            return updated
        roots = updated


def company_entities(enriched: DataFrame, similarity: float = 0.85) -> DataFrame:
    """One row per company name ignoring case, with the entity that its spellings belong to.

    A name's words are its runs of letters and digits; a word weighs the more the fewer
    names have it, so "Bank" or "Inc" hardly count. Names with the same words, or whose
    shared words have at least similarity of the weight of all words in either, are one
    entity, also through other names. An entity goes by its name with the most complaints.

    Returns company_key, company_name, entity_name, complaint_count, entity_complaint_count.
    """
    lower = F.lower("company")
    names = enriched.where("company IS NOT NULL").groupBy(lower.alias("name")).agg(F.min("company").alias("company_name"), F.count("*").alias("complaint_count"))
    words = F.array_sort(F.array_distinct(F.filter(F.split("name", r"[^\p{L}\p{N}]+", -1), lambda word: word != "")))
    names = cut_lineage(names.select(F.md5("name").alias("company_key"), "company_name", "complaint_count", words.alias("words")), reliable=True)
    total = names.count()
    exploded = names.select("words", F.explode("words").alias("word"))
    weights = exploded.groupBy("word").agg(F.ln(F.lit(total) / F.count("*")).alias("weight"))
    # One row per set of words; its hash stands for it.
    sets = names.where(F.size("words") > 0).select("words").distinct().select(F.xxhash64("words").alias("id"), F.explode("words").alias("word"))
    heaviest = F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False)
    weighted = sets.join(weights, "word").groupBy("id").agg(heaviest.alias("words"))
    groups = linked_groups(match_names(weighted, similarity))

    keyed = names.withColumn("id", F.when(F.size("words") > 0, F.xxhash64("words")).otherwise(F.xxhash64("company_key")))
    entity = keyed.join(groups, "id", "left").withColumn("entity", F.coalesce("root", "id"))
    whole = Window.partitionBy("entity")
    first = F.min(F.struct(-F.col("complaint_count"), "company_name")).over(whole)["company_name"]
    return entity.select("company_key", "company_name", first.alias("entity_name"), "complaint_count", F.sum("complaint_count").over(whole).alias("entity_complaint_count"))
