"""Found passages of a text as arrays of spans, with built-in functions only.

A span is a struct of start, end (code points, end exclusive), kind and value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,value:string>"


#: Spans that are worked on together. Adding to an array or text copies it, so long ones are built from parts.
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out only once."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items."""

    def cut(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
        numbers = F.when(F.size(items) > 0, numbers).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda number: F.slice(items, number * BLOCK + 1, BLOCK))

    return bound(items, cut)


def with_spans(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add one array of spans per kind of pattern: its leftmost matches that do not overlap, in order.

    A pattern never matches nothing. Texts without a match are searched once; the others
    are also split at the matches, whose places follow from the lengths of all parts.
    """
    df = df.withColumns({f"{kind}_hits": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()})

    def parts(kind: str, pattern: str) -> Column:
        hits = F.col(f"{kind}_hits")
        gaps = F.when(F.size(hits) > 0, F.slice(F.split(text, pattern, -1), 1, F.size(hits))).otherwise(F.array().cast("array<string>"))
        return in_blocks(F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("length"), hit.alias("hit"))))

    def placed(kind: str) -> Column:
        blocks = F.col(f"{kind}_parts")
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, part: total + part["gap"] + part["length"]))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)))

        def add(done: Column, part: Column) -> Column:
            start = done["at"] + part["gap"]
            end = start + part["length"]
            span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["hit"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        def place(block: Column, start: Column) -> Column:
            return F.aggregate(block, F.struct(start.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")), add, lambda done: done["spans"])

        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), place))

    df = df.withColumns({f"{kind}_parts": parts(kind, pattern) for kind, pattern in patterns.items()})
    return df.withColumns({kind: placed(kind) for kind in patterns}).drop(*[f"{kind}_{part}" for kind in patterns for part in ("hits", "parts")])


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def listed(spans: str, kinds: list[str], kind_first: bool) -> Column:
    """The spans of the given kinds as `kind:start:end`, comma-joined, in order of start and kind or of kind and start."""
    order = F.array(*map(F.lit, kinds))

    def place(span: Column) -> Column:
        rank = F.array_position(order, span["kind"]).alias("rank")
        return F.struct(*[rank, span["start"]][:: 1 if kind_first else -1], span["end"], span["kind"])

    chosen = F.array_sort(F.transform(F.filter(spans, lambda span: span["kind"].isin(kinds)), place))
    return F.array_join(F.transform(chosen, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def masked(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in brackets; spans that overlap become one."""

    def add_block(done: Column, block: Column) -> Column:
        end = F.array_max(F.transform(block, lambda span: span["end"]))
        near = F.struct(done["at"].alias("start"), F.substring(text, done["at"] + 1, end - done["at"]).alias("text"))

        def mask(near: Column) -> Column:
            def add(done: Column, span: Column) -> Column:
                fresh = span["start"] >= done["at"]
                kept = F.substring(near["text"], done["at"] - near["start"] + 1, span["start"] - done["at"])
                out = F.when(fresh, F.concat(done["out"], kept, F.lit("["), span["kind"], F.lit("]"))).otherwise(done["out"])
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

            return F.aggregate(block, F.struct(near["start"].alias("at"), F.lit("").alias("out")), add)

        return bound(bound(near, mask), lambda part: F.struct(part["at"].alias("at"), F.concat(done["out"], part["out"]).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(in_blocks(F.array_sort(spans)), start, add_block, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """docs with the spans of found (doc_id, text_hash, spans) masked in the text; n_chars follows where there is one.

    found holds only texts that change, each once.
    """
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), F.col("spans").alias("found_spans"))
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    joined = docs.join(found, same, "left")
    changed = F.when(F.col("found_spans").isNull(), F.col("text")).otherwise(masked("text", "found_spans"))
    columns = [changed.alias("text") if name == "text" else F.col(name) for name in docs.columns]
    out = joined.select(*columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
