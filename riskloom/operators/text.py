"""Narrative text features: selection, cleaning, word counts, urgency, sentiment and TF-IDF.

Texts are cleaned, matched and scored, and terms counted and weighted, where the
documents lie, many at a time in Arrow batches.
Only TF-IDF shuffles: once by term for document frequencies.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.functions import strip_ws

#: Word characters once :func:`_blank_symbols` has run: of the others only ASCII ones are left.
_WORD = r"[A-Za-z0-9_\u0080-\U0010ffff]"
#: Patterns over parts of texts, one a line, so that no match reaches beyond its part.
_LINK = re.compile(r"http[^\n]+|www\.[^\n]+")
#: A run of characters with an '@' inside, matched from its start only.
_EMAIL = re.compile(r"(?<![^ \n])[^ \n][^ \n@]*+@[^ \n]+")
#: A whole word of two or more x.
_REDACTION = re.compile(rf"(?<!{_WORD})xx++(?!{_WORD})")
_ENCLOSED_LETTERS = [(0x24B6, 0x24E9), (0x1F130, 0x1F149), (0x1F150, 0x1F169), (0x1F170, 0x1F189)]

#: Words removed from cleaned narratives because they carry no topic signal.
BOILERPLATE_WORDS = [
    "complaint",
    "consumer",
    "cfpb",
    "please",
    "thank",
    "thanks",
    "information",
    "received",
    "stated",
    "provided",
]

#: Urgency categories and their phrases, in reporting order.
URGENCY_RULES = [
    ("Fraud / Scam", ["fraud", "scam", "identity theft", "stolen identity"]),
    ("Unauthorized Activity", ["unauthorized", "not authorized", "did not authorize"]),
    ("Legal / Escalation", ["lawsuit", "attorney", "legal action", "court", "sue"]),
    ("Foreclosure / Repossession", ["foreclosure", "repossession", "repossess", "eviction"]),
    ("Immediate Financial Harm", ["urgent", "emergency", "immediately", "financial hardship", "unable to pay"]),
]


class NoNarratives(RuntimeError):
    """Raised when no complaint carries a usable narrative."""


def select_narratives(current: DataFrame, text_col: str = "complaint_what_happened") -> DataFrame:
    """Complaints with a non-empty narrative (surrounding white space removed).

    Fails with :class:`NoNarratives` when none remain.  The result is
    persisted: the emptiness check already computes it, and cleaning,
    urgency and sentiment all read it.
    """
    narrative = strip_ws(F.coalesce(F.col(text_col), F.lit("")))
    out = current.select(
        "complaint_id", narrative.alias("narrative"), "date_received", "company", "product", "state"
    ).filter(F.col("narrative") != F.lit(""))
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    if out.isEmpty():
        raise NoNarratives("no complaint narrative remains after removing empty ones")
    return out


def _is_word_character(c: str) -> bool:
    """Letters, marks, digits, connectors and joiners, as Unicode defines the characters of words."""
    kind = unicodedata.category(c)
    return kind[0] in "LM" or kind in ("Nd", "Nl", "Pc") or c in "\u200c\u200d" or any(a <= ord(c) <= b for a, b in _ENCLOSED_LETTERS)


def _blank_symbols(parts: str) -> str:
    """``parts`` with a space for every character outside ASCII that no word has."""
    if parts.isascii():
        return parts
    return parts.translate({ord(c): " " for c in set(parts) if c > "\x7f" and not _is_word_character(c)})


def _parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, str]:
    """The white-space separated parts of texts: each one's text and number, and the distinct parts by number, one a line.

    A part occurs many times in a few thousand texts, and is worked on once.
    """
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    parts = split.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    return text, parts.indices.to_numpy(), "\n".join(parts.dictionary.to_pylist())


def _clean_lowered(texts: pa.Array, boilerplate: frozenset[str]) -> pa.Array:
    text, part, parts = _parts(texts)
    parts = _EMAIL.sub(" ", _LINK.sub(" ", parts))
    parts = re.sub(r"[^a-z\n]+", " ", _REDACTION.sub(" ", _blank_symbols(parts)))
    words = pa.array([" ".join(w for w in line.split() if w not in boilerplate) for line in parts.split("\n")], pa.string())
    used = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)[part]
    return pc.binary_join(_lists(text[used], len(texts), words.take(pa.array(part[used])))[0], " ")


def clean_text(c: Column | str, boilerplate: Sequence[str] = BOILERPLATE_WORDS) -> Column:
    """Lowercase and strip URLs, e-mails, redactions, numbers, non-letters and boilerplate words.

    NULL gives ''.  Word boundaries, white space and digits follow Unicode rules.
    Nothing that is dropped reaches over white space, so each distinct part between
    white space is cleaned once for many texts.
    """
    dropped = frozenset(boilerplate)

    def clean(texts: pa.Array) -> pa.Array:
        pieces = [texts.slice(start, DOCUMENTS) for start in range(0, len(texts), DOCUMENTS)]
        return pa.concat_arrays([_clean_lowered(piece, dropped) for piece in pieces]) if pieces else texts

    return F.arrow_udf(clean, "string")(F.lower(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))))


def cleaned_once(text_col: str = "narrative") -> Column:
    """The cleaned text as a generated column ``cleaned``.

    Spark moves a filter on a plain column below it and cleans every text a second
    time there; a filter on a generated column stays above.
    """
    return F.explode(F.array(clean_text(text_col))).alias("cleaned")


def clean_narratives(narratives: DataFrame) -> DataFrame:
    return narratives.select("complaint_id", cleaned_once())


def narrative_word_counts(cleaned: DataFrame, min_chars: int = 20) -> DataFrame:
    """Cleaned narratives of at least ``min_chars`` characters with their word counts."""
    return cleaned.filter(F.length("cleaned") >= min_chars).select(
        "complaint_id", "cleaned", F.size(F.split("cleaned", " ")).cast("int").alias("narrative_word_count")
    )


def _phrase_pattern(phrases: Sequence[str]) -> str:
    """Any of the phrases as whole words, with the characters beside it."""
    return rf"(?:\A|[^\p{{L}}\p{{N}}_])(?:{'|'.join(phrases)})(?:[^\p{{L}}\p{{N}}_]|\z)"


def urgency_reason(text: Column | str, rules=URGENCY_RULES) -> Column:
    """The matched categories of a narrative's lowercase form joined by ' | ', NULL when there is none."""
    names = [name for name, _ in rules]

    def match(texts: pa.Array, *patterns: pa.Array) -> pa.Array:
        hits = [pc.fill_null(pc.match_substring_regex(texts, same[0].as_py()), False).to_numpy(zero_copy_only=False) for same in patterns]
        found, number = np.unique(np.array(hits), axis=1, return_inverse=True)
        reasons = [" | ".join(name for name, hit in zip(names, column, strict=True) if hit) or None for column in found.T]
        return pa.array(reasons, pa.string()).take(pa.array(number.ravel()))

    # As arguments, the patterns stand in the query plan.
    patterns = [F.lit(_phrase_pattern(phrases)) for _, phrases in rules]
    return F.arrow_udf(match, "string")(F.lower(F.col(text) if isinstance(text, str) else text), *patterns)


def urgency_columns(text: Column | str, rules=URGENCY_RULES) -> tuple[Column, Column]:
    """``(urgency_flag, urgency_reason)`` for a narrative, matched on its lowercase form."""
    reason = urgency_reason(text, rules)
    return F.when(reason.isNotNull(), 1).otherwise(0), reason


def detect_urgency(narratives: DataFrame, text_col: str = "narrative") -> DataFrame:
    flag, reason = urgency_columns(text_col)
    return narratives.select("complaint_id", flag.alias("urgency_flag"), reason.alias("urgency_reason"))


def sentiment_label(score: Column | str, threshold: float = 0.05) -> Column:
    """Positive at or above ``threshold``, Negative at or below its negative, else Neutral."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s >= F.lit(threshold), F.lit("Positive"))
        .when(s <= F.lit(-threshold), F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


# Rule constants of the valence-aware sentiment model (Hutto and Gilbert, 2014).
BOOSTER_STEP = 0.293
CAPS_STEP = 0.733
NEGATION_SCALAR = -0.74
DISTANCE_DAMPING = [1.0, 0.95, 0.9]
CONTRAST_BEFORE, CONTRAST_AFTER = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MAX = 0.18, 0.96
NORMALIZATION_ALPHA = 15.0


#: Tokens for sentiment: word characters, with inner apostrophes or hyphens kept ("don't", "good-faith").
SENTIMENT_TOKEN = re.compile(rf"{_WORD}+(?:['\-]{_WORD}+)*")
MODIFIER_KINDS = ("booster", "dampener", "negator")


class _Lexicon:
    """The lexicon's rows sorted by term, as arrays: several rows may share a term."""

    def __init__(self, rows: list[tuple[str, str, float | None]]) -> None:
        rows = sorted(rows, key=lambda row: row[0])
        terms, self.sizes = np.unique(np.array([row[0] for row in rows], dtype=object), return_counts=True)
        self.terms = pa.array(terms, pa.string())
        self.starts = np.cumsum(self.sizes) - self.sizes
        phrases = [term.split(" ", 1) for term in terms if " " in term]
        self.firsts, self.seconds = (pa.array([phrase[i] for phrase in phrases], pa.string()) for i in (0, 1))
        self.valence = np.array([0.0 if row[2] is None else row[2] for row in rows])
        self.is_valence = np.array([row[1] == "valence" and row[2] is not None for row in rows])
        self.is_contrast = np.array([row[1] == "contrast" for row in rows])
        self.modifier = np.array([MODIFIER_KINDS.index(row[1]) + 1 if row[1] in MODIFIER_KINDS else 0 for row in rows])

    def numbers(self, terms: pa.Array) -> np.ndarray:
        """The place of each term among the lexicon's terms, -1 for others."""
        return pc.fill_null(pc.index_in(terms, self.terms), -1).to_numpy()

    def rows_at(self, places: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each lexicon row of the terms found, with the place where its term stands."""
        places, numbers = places[numbers >= 0], numbers[numbers >= 0]
        sizes = self.sizes[numbers]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(places, sizes), np.repeat(self.starts[numbers], sizes) + within


def _sentiment_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The tokens of texts in order: each one's text and number, and the spellings by number."""
    text, part, parts = _parts(texts)
    found = [SENTIMENT_TOKEN.findall(line) for line in _blank_symbols(parts).split("\n")]
    sizes = np.array([len(tokens) for tokens in found])
    repeats = sizes[part]
    within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    return np.repeat(text, repeats), np.repeat((np.cumsum(sizes) - sizes)[part], repeats) + within, [token for tokens in found for token in tokens]


def _valence_sums(texts: pa.Array, mixed: np.ndarray, lexicon: _Lexicon) -> np.ndarray:
    """Summed valences of each text's words and phrases, adjusted by the words around them."""
    text, word, spelt = _sentiment_tokens(texts)
    start = np.searchsorted(text, np.arange(len(texts)))[text]
    lower = pa.array([w.lower() for w in spelt], pa.string())
    capitals = np.array([w == w.upper() and w != w.lower() for w in spelt], dtype=bool)

    single, row = lexicon.rows_at(np.arange(len(word)), lexicon.numbers(lower)[word])
    opens, closes = (pc.is_in(lower, part).to_numpy(zero_copy_only=False)[word] for part in (lexicon.firsts, lexicon.seconds))
    last = np.flatnonzero(opens[:-1] & closes[1:] & (text[:-1] == text[1:])) + 1
    pairs = pc.binary_join_element_wise(lower.take(pa.array(word[last - 1])), lower.take(pa.array(word[last])), " ")
    phrase, phrase_row = lexicon.rows_at(last, lexicon.numbers(pairs))
    in_phrase = np.zeros(len(word) + 1, dtype=bool)
    in_phrase[phrase] = in_phrase[phrase - 1] = True
    alone = ~in_phrase[single]
    end, row = np.concatenate([single[alone], phrase]), np.concatenate([row[alone], phrase_row])
    shouting = np.concatenate([(capitals[word] & mixed[text])[single[alone]], np.zeros(len(phrase), dtype=bool)])

    modifier = np.zeros(len(word), dtype=np.int64)
    np.maximum.at(modifier, end, lexicon.modifier[row])
    contrast_at = np.full(len(texts), len(word))
    contrasts = end[lexicon.is_contrast[row]]
    np.minimum.at(contrast_at, text[contrasts], contrasts)

    scored = lexicon.is_valence[row]
    end, valence, shift = end[scored], lexicon.valence[row[scored]], np.where(shouting[scored], CAPS_STEP, 0.0)
    negation = np.ones(len(end))
    for distance, damping in enumerate(DISTANCE_DAMPING, start=1):
        before = np.where(end - distance >= start[end], modifier[end - distance], 0)
        shift += np.array([0.0, BOOSTER_STEP * damping, -BOOSTER_STEP * damping, 0.0])[before]
        negation *= np.array([1.0, 1.0, 1.0, NEGATION_SCALAR])[before]
    at = contrast_at[text[end]]
    contrast = np.where(at == len(word), 1.0, np.where(end < at, CONTRAST_BEFORE, np.where(end > at, CONTRAST_AFTER, 1.0)))
    adjusted = (valence + np.where(valence < 0, -1.0, 1.0) * shift) * negation * contrast
    return np.bincount(text[end], adjusted, minlength=len(texts))


def with_sentiment(docs: DataFrame, lexicon: DataFrame, text_col: str = "narrative", contrast_word: str = "but") -> DataFrame:
    """``docs`` with ``sentiment_score`` and ``sentiment_label`` in place of the uncleaned text they are scored by.

    1. Each token and each phrase of two tokens is looked up in the lexicon;
       a phrase replaces its single words.
    2. Each valence is adjusted by the modifiers one, two and three tokens before it
       (boosters and dampeners with distance damping, negation), by capitals and by
       its side of the first contrast word.
    3. One sum per text, then punctuation emphasis and normalisation.

    A text is scored where it lies, many at a time, so no row per token is ever made.
    The lexicon is a list of words that every task gets whole.
    """
    rows = lexicon.select(F.lower("token"), "kind", F.col("valence").cast("double")).where(F.col("token").isNotNull()).collect()
    words = _Lexicon([*map(tuple, rows), (contrast_word, "contrast", None)])
    raw = F.col(text_col)
    bangs = F.length(raw) - F.length(F.replace(raw, F.lit("!"), F.lit("")))
    questions = F.length(raw) - F.length(F.replace(raw, F.lit("?"), F.lit("")))
    emphasis = F.least(bangs, F.lit(EXCLAMATION_MAX)) * F.lit(EXCLAMATION_STEP) + F.when(
        questions > 1, F.least(questions * F.lit(QUESTION_STEP), F.lit(QUESTION_MAX))
    ).otherwise(F.lit(0.0))
    kept = docs.drop(text_col).columns
    mixed = F.coalesce(raw.rlike(r"\p{Lu}") & raw.rlike(r"\p{Ll}"), F.lit(False))
    texts = docs.select(*kept, emphasis.alias("_emphasis"), mixed.alias("_mixed"), raw.alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            *columns, mixed, raw_texts = batch.columns
            total = _valence_sums(raw_texts, mixed.to_numpy(zero_copy_only=False), words)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.float64())], names=[*kept, "_emphasis", "_total"])

    schema = StructType([*texts.schema.fields[:-2], StructField("_total", DoubleType())])
    t = F.col("_total")
    boosted = F.when(t > 0, t + F.col("_emphasis")).when(t < 0, t - F.col("_emphasis")).otherwise(t)
    compound = F.round(boosted / F.sqrt(boosted * boosted + F.lit(NORMALIZATION_ALPHA)), 4)
    scored = texts.mapInArrow(score, schema).select(*kept, compound.alias("sentiment_score"))
    return scored.withColumn("sentiment_label", sentiment_label("sentiment_score"))


def score_sentiment(
    narratives: DataFrame,
    lexicon: DataFrame,
    text_col: str = "narrative",
    key: str = "complaint_id",
    contrast_word: str = "but",
) -> DataFrame:
    """Sentiment score and label per narrative, from the uncleaned text; see :func:`with_sentiment`."""
    return with_sentiment(narratives.select(key, text_col), lexicon, text_col, contrast_word)


#: Documents whose terms are numbered together, which bounds what a task holds besides its input.
DOCUMENTS = 2000


def _stop_array(stop_words: DataFrame) -> pa.Array:
    word = F.lower(F.col(stop_words.columns[0]))
    return pa.array([row[0] for row in stop_words.select(word).distinct().collect()], pa.string())


def _term_places(cleaned: pa.Array, stop_words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every occurrence of a unigram or bigram: its row, its term's number, and the terms by number.

    Tokens are runs of two or more word characters; bigrams join tokens that follow each
    other without the stop words.  Words are numbered once, and all else is done on numbers.
    """
    texts = pc.fill_null(cleaned, "")
    if pc.any(pc.match_substring_regex(texts, "[^a-z ]")).as_py():
        texts = pa.array([" ".join(re.findall(r"\w\w+", text)) for text in texts.to_pylist()], pa.string())
    split = pc.ascii_split_whitespace(texts)
    tokens = split.flatten().dictionary_encode()
    words, word = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    is_term = pc.and_not(pc.greater(pc.utf8_length(words), 1), pc.is_in(words, stop_words)).to_numpy(zero_copy_only=False)
    used = is_term[word]
    word, row = word[used], row[used]
    follows = row[1:] == row[:-1]
    pairs = pa.array(word[:-1][follows] * len(words) + word[1:][follows]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(words), 1))
    bigrams = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(second)), " ")
    places = np.concatenate([word, pairs.indices.to_numpy() + len(words)])
    return np.concatenate([row, row[1:][follows]]), places, pa.concat_arrays([words, bigrams])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS):
            yield batch.slice(start, DOCUMENTS)


def _count_pairs(row: np.ndarray, number: np.ndarray, numbers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of row and number, in order, and how often each occurs."""
    pairs, counts = np.unique(row * max(numbers, 1) + number, return_counts=True)
    return *np.divmod(pairs, max(numbers, 1)), counts


def _lists(row: np.ndarray, rows: int, *values: pa.Array) -> list[pa.ListArray]:
    """Values ordered by row as one list per row."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, v) for v in values]


def document_terms(docs: DataFrame, stop_words: DataFrame, text_col: str = "cleaned") -> DataFrame:
    """One row per document: ``(complaint_id, terms array<string>, counts array<int>)``.

    Terms are the unigrams and bigrams after stop-word removal, tokens runs of
    two or more word characters.  A document is counted where it lies, so no
    row per token is ever sorted, shuffled or stored.
    """
    stop = _stop_array(stop_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            row, place, terms = _term_places(batch.column(1), stop)
            row, place, counts = _count_pairs(row, place, len(terms))
            lists = _lists(row, batch.num_rows, terms.take(pa.array(place)), pa.array(counts.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["complaint_id", "terms", "counts"])

    return docs.select("complaint_id", text_col).mapInArrow(count, "complaint_id string, terms array<string>, counts array<int>")


def term_totals(docs: DataFrame, stop_words: DataFrame, text_col: str = "cleaned") -> DataFrame:
    """``(term, df, total)``: the documents with each term of :func:`document_terms` and its occurrences in them.

    Tasks add up the terms of many documents before any row leaves them.
    """
    stop = _stop_array(stop_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            row, place, terms = _term_places(batch.column(0), stop)
            total = np.bincount(place, minlength=len(terms))
            df = np.bincount(_count_pairs(row, place, len(terms))[1], minlength=len(terms))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([terms.take(pa.array(used)), pa.array(df[used]), pa.array(total[used])], names=["term", "df", "total"])

    parts = docs.select(text_col).mapInArrow(count, "term string, df long, total long")
    return parts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))


def term_frequencies(terms: DataFrame) -> DataFrame:
    """Occurrences ``tf`` per (complaint, term) from the rows of :func:`document_terms`."""
    return terms.select("complaint_id", F.explode(F.arrays_zip("terms", "counts")).alias("_t")).select(
        "complaint_id", F.col("_t.terms").alias("term"), F.col("_t.counts").alias("tf")
    )


def build_vocabulary(
    totals: DataFrame,
    n_docs: Column | int,
    min_df: int = 5,
    max_df_ratio: float = 0.9,
    max_features: int = 6000,
) -> DataFrame:
    """Of the rows of :func:`term_totals`, terms with ``min_df <= df <= max_df_ratio * N``, the ``max_features`` most frequent
    by total occurrences (ties by term), with a 0-based column index and IDF.

    The cap bounds the vocabulary, which makes it safe to broadcast.
    """
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    kept = totals.filter((F.col("df") >= min_df) & (F.col("df") <= n * F.lit(max_df_ratio)))
    top = kept.orderBy(F.col("total").desc(), "term").limit(max_features)
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return top.select(
        "term",
        "df",
        idf.alias("idf"),
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
    )


def tfidf_matrix(docs: DataFrame, stop_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Sublinear TF-IDF weights, L2-normalised: ``(complaint_id, idx array<int>, val array<double>)`` per document.

    ``idx`` holds the ascending ``term_index`` of the document's terms; documents without a
    vocabulary term have no row.  The vocabulary is capped, so every task gets all of it.
    """
    stop = _stop_array(stop_words)
    entries = sorted(vocabulary.select("term_index", "term", "idf").collect())
    shared = docs.sparkSession.sparkContext.broadcast((pa.array([e.term for e in entries], pa.string()), np.array([e.idf for e in entries], float)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, idf = shared.value
        for batch in _pieces(batches):
            row, place, terms = _term_places(batch.column(1), stop)
            column = pc.fill_null(pc.index_in(terms, known), -1).to_numpy()[place]
            row, column, tf = _count_pairs(row[column >= 0], column[column >= 0], len(known))
            weight = (1.0 + np.log(tf)) * idf[column]
            norm = np.sqrt(np.bincount(row, weight * weight, minlength=batch.num_rows))
            lists = _lists(row, batch.num_rows, pa.array(column.astype(np.int32)), pa.array(weight / norm[row]))
            out = pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["complaint_id", "idx", "val"])
            yield out.filter(pa.array(norm > 0))

    return docs.select("complaint_id", "cleaned").mapInArrow(weigh, "complaint_id string, idx array<int>, val array<double>")


def term_weights(matrix: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The entries of a :func:`tfidf_matrix` as rows ``(complaint_id, term, term_index, weight)``."""
    entries = matrix.select("complaint_id", F.explode(F.arrays_zip("idx", "val")).alias("_e")).select(
        "complaint_id", F.col("_e.idx").alias("term_index"), F.col("_e.val").alias("weight")
    )
    return entries.join(F.broadcast(vocabulary.select("term", "term_index")), "term_index").select(
        "complaint_id", "term", "term_index", "weight"
    )


def fit_vocabulary(docs: DataFrame, stop_words: DataFrame, min_df: int = 5, max_df_ratio: float = 0.9, max_features: int = 6000) -> DataFrame:
    """The vocabulary of cleaned documents ``(complaint_id, cleaned)``, kept for its several readers."""
    from riskloom.operators.topics import cut_lineage

    return cut_lineage(build_vocabulary(term_totals(docs, stop_words), docs.count(), min_df, max_df_ratio, max_features))


def tfidf(docs: DataFrame, stop_words: DataFrame, min_df: int = 5, max_df_ratio: float = 0.9, max_features: int = 6000):
    """Returns ``(vocabulary, weights)`` for cleaned documents ``(complaint_id, cleaned)``."""
    vocabulary = fit_vocabulary(docs, stop_words, min_df, max_df_ratio, max_features)
    return vocabulary, term_weights(tfidf_matrix(docs, stop_words, vocabulary), vocabulary)
