"""Secrets in texts: self-evident ones, and weak candidates that other parts of a credential confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.spans import count_kind, mask_documents, with_spans
from riskloom.llm.storage import broadcast_if_small, store

#: Secrets that are reported wherever they stand.
STRONG = {
    "assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
ASSIGNED_VALUE = r"[A-Za-z0-9+/_.=-]{8,}$"
ASSIGNED_NAME = r"(?i)^(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
#: Parts that are ordinary text by themselves.
IDENTIFIER = r"(?i)(?<![A-Za-z0-9_])(?:user(?:_?name)?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?|key_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@+-]{3,}"
ENDPOINT = r"(?i)(?<![A-Za-z0-9_])(?:[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+|(?:host(?:_?name)?|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9][A-Za-z0-9.:-]{3,})"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
#: What tells whose credential it is; its own characters are no secret that goes with it.
IDENTIFYING = f"{STRONG['access']}|{IDENTIFIER}"
KINDS = [*STRONG, "identifier", "candidate", "endpoint"]


def _gap(chosen: Column) -> Column:
    """Characters between a part and the nearest chosen part of its text: negative where they overlap, null without one."""
    text = Window.partitionBy("doc_id", "text_hash")
    # Both windows only grow from row to row, so a text with many parts takes no longer for each.
    before = F.col("start") - F.max(F.when(chosen, F.col("end"))).over(text.orderBy("start"))
    after = F.min(F.when(chosen, F.col("start"))).over(text.orderBy(F.desc("start"))) - F.col("end")
    return F.least(before, after)


def _without_identifying(text: str) -> Column:
    """The text with line breaks in place of identifiers and access keys, so that all other places stay."""
    hits = F.regexp_extract_all(text, F.lit(IDENTIFYING), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, IDENTIFYING, -1), hits, lambda gap, hit: F.concat(gap, F.coalesce(F.repeat(F.lit("\n"), F.length(hit)), F.lit("")))), "")


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Spans of secrets in every whole text.

    Assignments to a secret's name, access keys and long hexadecimal strings are always
    reported. Account identifiers, service endpoints and mixed strings of letters and
    digits are weak candidates: parts of a text are linked if at most reach characters
    lie between the end of one and the start of the other, and an identifier is reported
    only next to a secret or candidate, a candidate only next to an identifier, and an
    endpoint only next to both. An identifier's own value never counts as its secret.

    docs has doc_id and text; other columns are ignored. Returns per row of docs doc_id,
    text_hash and spans (see riskloom.llm.spans). A null or empty text has no spans;
    repeated rows each get their own result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(texts, "text", STRONG | {"identifier": IDENTIFIER, "endpoint": ENDPOINT})
    found = found.withColumn("assign", F.filter("assign", lambda span: F.regexp_replace(span["value"], ASSIGNED_NAME, "").rlike(f"^{ASSIGNED_VALUE}")))
    # Candidates count only beside an identifier, so other texts need no search for them.
    found = with_spans(found.withColumn("searched", F.when(F.size("identifier") + F.size("access") > 0, _without_identifying("text")).otherwise("")), "searched", {"candidate": CANDIDATE})
    scanned = store(
        found.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.concat(*STRONG).alias("strong"),
            F.when(F.size("identifier") + F.size("access") + F.size("endpoint") > 0, F.concat("identifier", "candidate", "endpoint", *STRONG)).alias("parts"),
        )
    )
    parts = scanned.where("parts IS NOT NULL").select("doc_id", "text_hash", F.explode("parts").alias("part")).select("doc_id", "text_hash", "part.*").distinct()
    parts = parts.withColumns({"identifier_gap": _gap(F.col("kind") == "identifier"), "access_gap": _gap(F.col("kind") == "access")})
    # A hexadecimal value of an identifier is no second part, nor is an assignment of an access key one for that key.
    opens = F.col("kind").isin("candidate", "assign") | ((F.col("kind") == "hex") & F.coalesce(F.col("identifier_gap") >= 0, F.lit(True)))
    opens_access = opens & F.coalesce(F.col("access_gap") >= 0, F.lit(True))
    linked = (
        parts.withColumns({"secret_gap": _gap(opens), "access_secret_gap": _gap(opens_access)})
        .where(((F.col("identifier_gap") <= reach) & (F.col("secret_gap") <= reach)) | ((F.col("access_gap") <= reach) & (F.col("access_secret_gap") <= reach)))
        .where(~F.col("kind").isin(*STRONG))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "value"))).alias("linked"))
    )
    linked = store(linked.select(F.col("doc_id").alias("linked_id"), F.col("text_hash").alias("linked_hash"), "linked"))
    same = scanned["doc_id"].eqNullSafe(linked["linked_id"]) & (scanned["text_hash"] == linked["linked_hash"])
    joined = scanned.join(broadcast_if_small(linked, 1000), same, "left")
    return joined.select("doc_id", "text_hash", F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.concat("strong", "linked")).alias("spans"))


def redact_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """docs with every secret masked by its kind in brackets; all rows and columns stay."""
    found = store(find_secrets(docs, reach).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]))
    return mask_documents(docs, broadcast_if_small(found, 1000))


__all__ = ["KINDS", "STRONG", "count_kind", "find_secrets", "redact_secrets"]
