"""Personal data in texts, and the words beside it that would still give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.spans import SPAN, bound, in_blocks, mask_documents, with_spans
from riskloom.llm.storage import broadcast_if_small, store

#: Possessive quantifiers keep long runs of these characters linear and off the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})){3}$"
TERM = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{L}\p{N}])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, 1).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.length(digits).between(16, 19) & (F.aggregate(F.sequence(F.lit(1), F.least(F.length(digits), F.lit(19))), F.lit(0), add) % 10 == 0)


def find_entities(texts: DataFrame) -> DataFrame:
    """Add spans: the e-mail addresses, IP addresses, card and phone numbers of the column text (not null)."""
    found = with_spans(texts, "text", PATTERNS)
    valid = [
        F.col("email"),
        F.filter("ip", lambda span: span["value"].rlike(IP_PARTS)),
        F.filter("card", lambda span: _passes_luhn(span["value"])),
        F.filter("phone", lambda span: F.length(_digits(span["value"])).between(8, 15)),
    ]
    return found.withColumn("spans", F.concat(*valid)).drop(*PATTERNS)


def find_personal_data(docs: DataFrame, reach: int = 60, contexts: int = 3, disclosure: float = 0.8) -> DataFrame:
    """Spans of personal data in every whole text, and of terms that disclose it.

    A term discloses an entity if seeing it tells almost as much as seeing the entity:
    their pointwise mutual information, from how often the term stands within reach
    characters of the entity and how often in the whole corpus, is at least the share
    disclosure of the entity's own information. Both must meet in several different
    contexts. Copies of one context count once, and so do copies of one text in the
    corpus. Such terms are reported (kind `term`) where they stand beside the entity.

    docs has doc_id and text; other columns are ignored. Returns per row of docs doc_id,
    text_hash and spans. A null or empty text has no spans; repeated rows each get theirs.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = find_entities(texts.withColumn("text_hash", F.xxhash64("text")))

    def beside(block: Column) -> Column:
        """The text before and behind every span of a block, read from the part of the text around the block."""
        first = F.greatest(F.array_min(F.transform(block, lambda span: span["start"])) - reach, F.lit(0))
        last = F.array_max(F.transform(block, lambda span: span["end"])) + reach

        def sides(near: Column) -> Column:
            def both(span: Column) -> Column:
                start = F.greatest(span["start"] - reach, F.lit(0))
                places = [(start, span["start"] - start, F.lit(True)), (span["end"], F.lit(reach), F.lit(False))]
                return F.array(*[F.struct(span["value"].alias("entity"), at.alias("at"), F.substring(near["text"], at - near["start"] + 1, size).alias("context"), before.alias("before")) for at, size, before in places])

            return F.flatten(F.transform(block, both))

        return bound(F.struct(first.alias("start"), F.substring("text", first + 1, last - first).alias("text")), sides)

    scanned = store(scanned.select("doc_id", "text_hash", "spans", F.flatten(F.transform(in_blocks(F.col("spans")), beside)).alias("contexts")))
    sides = scanned.where(F.size("spans") > 0).select("doc_id", "text_hash", F.explode("contexts").alias("side")).select("doc_id", "text_hash", "side.*").distinct()
    terms = with_spans(sides, "context", {"term": TERM}).withColumn("length", F.length("context")).select("*", F.explode("term").alias("span"))
    whole = ~((F.col("before") & (F.col("span.start") == 0) & (F.col("at") > 0)) | (~F.col("before") & (F.col("span.end") == F.col("length")) & (F.col("length") == reach)))
    terms = store(terms.where(whole).select("doc_id", "text_hash", "entity", F.xxhash64("context").alias("context"), "at", "span", F.lower("span.value").alias("name")))

    met = terms.select("entity", "context", "name").distinct()
    pairs = met.groupBy("entity", "name").agg(F.count("*").alias("together"))
    entities = met.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("windows"))
    pairs = store(pairs.where(F.col("together") >= contexts).join(entities, "entity"))
    candidates = store(pairs.select("name").distinct())

    # A text with n copies is counted n times and divided by n, so no text has to move to find its copies.
    copied = store(scanned.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1"))
    hashed = texts.withColumn("text_hash", F.xxhash64("text")).join(broadcast_if_small(copied, 40), "text_hash", "left")
    hashed = hashed.select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    words = hashed.select("copies", F.explode(F.split(F.lower("text"), r"[^\p{L}]+", -1)).alias("name"))
    counts = words.join(broadcast_if_small(candidates, 40), "name").groupBy("name", "copies").agg(F.count("*").alias("rows"))
    counts = counts.groupBy("name").agg(F.sum(F.expr("rows div copies")).alias("everywhere"))
    sizes = hashed.groupBy("copies").agg(F.sum(F.length("text")).alias("size"))
    size = sizes.agg(F.sum(F.expr("size div copies"))).first()[0] or 1
    windows = max(1.0, size / reach)  # as many contexts as the corpus could be cut into
    share = F.least(F.lit(1.0), F.col("everywhere") / windows)
    information = F.ln(F.col("together") / F.col("windows") / share) / F.ln(F.greatest(F.lit(windows) / F.col("windows"), F.lit(1.0000001)))
    disclosing = store(pairs.join(counts, "name").where(information >= disclosure).select("entity", "name"))

    placed = F.struct((F.col("span.start") + F.col("at")).alias("start"), (F.col("span.end") + F.col("at")).alias("end"), F.lit("term").alias("kind"), F.col("span.value").alias("value"))
    told = terms.join(broadcast_if_small(disclosing, 100), ["entity", "name"]).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(placed)).cast(f"array<{SPAN}>").alias("told"))
    told = store(told.select(F.col("doc_id").alias("told_id"), F.col("text_hash").alias("told_hash"), "told"))
    same = scanned["doc_id"].eqNullSafe(told["told_id"]) & (scanned["text_hash"] == told["told_hash"])
    joined = scanned.join(broadcast_if_small(told, 1000), same, "left")
    return joined.select("doc_id", "text_hash", F.when(F.col("told").isNull(), F.col("spans")).otherwise(F.concat("spans", "told")).alias("spans"))


def sanitise(docs: DataFrame, **limits: float) -> DataFrame:
    """docs with personal data and disclosing terms generalised to their kind in brackets."""
    found = store(find_personal_data(docs, **limits).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]))
    return mask_documents(docs, broadcast_if_small(found, 1000))
