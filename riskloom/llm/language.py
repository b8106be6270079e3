"""Language identification by compression."""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import small_batches

ASCII_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
#: Bytes of lower-case UTF-8 text with each ASCII sign and digit as a space.
SPACED = bytes(byte if byte >= 128 or byte in ASCII_LETTERS else 32 for byte in range(256))
UNKNOWN = "und"
#: Texts compressed at a time, in bytes: long texts are judged window by window.
WINDOW = 512
LEVEL = 3


def sample_texts(labelled: DataFrame, texts_per_language: int, chars_per_text: int) -> dict[str, str]:
    """One string of sample text per language, the most frequent language first.

    It holds one passage each of about texts_per_language texts, so about
    texts_per_language * chars_per_text characters, or of all where there are fewer.
    Hashes choose the texts and the places of the passages, as many texts may open with
    the same lines. Copies of a text count once.
    """
    hashed = labelled.where("lang IS NOT NULL AND text <> ''").select("lang", F.xxhash64("text").alias("hash"), "text")
    languages = hashed.groupBy("lang", "hash").count().groupBy("lang").agg(F.sum("count").alias("rows"), F.count("*").alias("texts")).orderBy(F.desc("rows"), "lang").collect()
    found: dict[str, list[str]] = {row.lang: [] for row in languages}
    chosen = F.lit(False)
    for row in languages:
        chosen |= (F.col("lang") == row.lang) & (F.pmod("hash", F.lit(row.texts)) < texts_per_language)
    place = F.pmod(F.crc32("text"), F.greatest(F.length("text") - chars_per_text, F.lit(0)) + 1).cast("int") + 1
    passage = F.substring("text", place, F.lit(chars_per_text))
    for row in hashed.where(chosen).groupBy("lang", "hash").agg(F.min(passage).alias("text")).orderBy("lang", "hash").collect():
        found[row.lang].append(row.text)
    return {lang: "\n".join(texts) for lang, texts in found.items()}


def words_only(text: str) -> bytes:
    """Lower-case words with one space between them: signs, digits and capitals say little about the language."""
    return b" ".join(text.lower().encode().translate(SPACED).split())


class Classifier:
    """Compresses a text with each language's dictionary; the smallest result names the language.

    Ties go to the language that comes first in samples.
    """

    def __init__(self, samples: dict[str, str]):
        self.compressors = {}
        for lang, text in samples.items():
            dictionary = zstandard.ZstdCompressionDict(words_only(text), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False)

    def classify(self, text: str) -> tuple[str, float]:
        """The language and the margin: bytes it saves over the second best, as a share of the latter's."""
        if not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = words_only(text)
        windows = [words[at : at + WINDOW] for at in range(0, len(words), WINDOW)]
        sizes = sorted(((sum(len(compressor.compress(window)) for window in windows), lang) for lang, compressor in self.compressors.items()), key=itemgetter(0))
        second = sizes[1][0] if len(sizes) > 1 else sum(map(len, windows)) + sizes[0][0]
        return sizes[0][1], (second - sizes[0][0]) / second


def identify_language(docs: DataFrame, samples: dict[str, str], min_margin: float = 0.0) -> DataFrame:
    """Name the language of every whole text, and reject texts with a narrow margin.

    Adds lang_pred (`und` for null texts and texts without letters), score (the margin
    from 0 to 1) and rejected (`und`, or a margin below min_margin) to docs, replacing
    columns of these names. Only the text is read for it. Ties go to the language that
    sorts first.
    """
    added = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    docs = docs.drop(*added)
    place = docs.columns.index("text")

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples)
        for batch in small_batches(batches):
            found = [classifier.classify(text or "") for text in batch.column(place).to_pylist()]
            columns = [[lang for lang, _ in found], [score for _, score in found], [lang == UNKNOWN or score < min_margin for lang, score in found]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns, added.values())], [*batch.schema.names, *added])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return docs.mapInArrow(classify, f"{schema}, lang_pred string, score double, rejected boolean")
