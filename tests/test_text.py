import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import text, topics
from riskloom.plans.warehouse import current_complaints_table
from riskloom.session import read_table

EXAMPLES = [
    (
        "On XX/XX/2024 I received a $500.00 charge. Please see http://a.io or me@x.com",
        "on i a charge see or",
        None,
    ),
    (
        "Card XXXX1234 wasn't mine, this is FRAUD; my attorney will act immediately",
        "card xxxx wasn t mine this is fraud my attorney will act immediately",
        "Fraud / Scam | Legal / Escalation | Immediate Financial Harm",
    ),
    ("A fraudulent fee was issued as a courtesy", "a fraudulent fee was issued as a courtesy", None),
    ("Thanks, XXXX", "", None),
]


def python_clean(s):
    """Brute-force cleaning with Python's Unicode regular expressions."""
    s = (s or "").lower()
    for pattern in [r"http\S+|www\.\S+", r"\S+@\S+", r"\b[xX]{2,}\b", r"\b(?:xx\s*){2,}\b", r"\b\d+\b", r"[^a-z\s]"]:
        s = re.sub(pattern, " ", s)
    s = re.sub(r"\b(?:" + "|".join(text.BOILERPLATE_WORDS) + r")\b", " ", s)
    return re.sub(r"\s+", " ", s).strip()


def python_urgency(s):
    low = s.lower()
    hits = []
    for name, phrases in text.URGENCY_RULES:
        if any(re.search(r"(?<![^\W_])" + re.escape(p) + r"(?![^\W_])", low) for p in phrases):
            hits.append(name)
    return " | ".join(hits) or None


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame([(str(i), t) for i, (t, _, _) in enumerate(EXAMPLES)], "complaint_id string, narrative string")


def test_cleaning_examples(examples):
    rows = sorted(text.clean_narratives(examples).collect())
    assert [r.cleaned for r in rows] == [c for _, c, _ in EXAMPLES]
    counted = {r.complaint_id: r.narrative_word_count for r in text.narrative_word_counts(text.clean_narratives(examples)).collect()}
    assert counted == {"0": 6, "1": 13, "2": 8}


def test_cleaning_of_odd_links_and_redactions(spark):
    # made-up texts: addresses without a name or host, links inside words, redactions beside letters and digits
    cases = ["@a b@ @c@d e", "me@www.site.org now", "seehttp://x.io/y\u00a0next", "xx\u00e9 xx_ \u00e9xx x xxx", "thanks\u3000thank thankful", "\u0661\u0662 7up 42"]
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert [r[0] for r in df.select(text.clean_text("t")).collect()] == [python_clean(t) for t in cases]


def test_distinct_parts_of_texts_are_worked_on_once():
    # made-up texts that repeat a few parts
    number, part, parts = text._parts(pa.array(["late fee,  late\u00a0fee", "late"]))
    assert (number.tolist(), part.tolist(), parts) == ([0, 0, 0, 0, 1], [0, 1, 0, 2, 0], "late\nfee,\nfee")


def test_urgency_examples(examples):
    got = {r.complaint_id: (r.urgency_flag, r.urgency_reason) for r in text.detect_urgency(examples).collect()}
    for i, (_, _, reason) in enumerate(EXAMPLES):
        assert got[str(i)] == (1 if reason else 0, reason)


def test_urgency_word_boundaries(spark):
    # made-up narratives probing phrase boundaries
    cases = {"a": "suede shoes", "b": "my attorneys called", "c": "we may sue.", "d": "not  authorized", "e": "court_date", "f": "scam1"}
    df = spark.createDataFrame(list(cases.items()), "complaint_id string, narrative string")
    got = {r.complaint_id: r.urgency_reason for r in text.detect_urgency(df).collect()}
    assert got == {"a": None, "b": None, "c": "Legal / Escalation", "d": None, "e": None, "f": None}


def test_cleaning_and_urgency_match_python_on_every_narrative(spark, data_root):
    current = current_complaints_table(spark, f"{data_root}/sf0.01")
    narratives = text.select_narratives(current)
    flag, reason = text.urgency_columns("narrative")
    rows = narratives.select("narrative", text.clean_text("narrative").alias("c"), reason.alias("r")).collect()
    assert len(rows) > 1000
    for r in rows:
        assert r.c == python_clean(r.narrative), r.narrative[:200]
        assert r.r == python_urgency(r.narrative), r.narrative[:200]


def test_select_narratives_strips_and_fails_when_empty(spark):
    df = spark.createDataFrame(
        [("1", "  text \n", "d", "c", "p", "s"), ("2", " \t", "d", "c", "p", "s"), ("3", None, "d", "c", "p", "s")],
        "complaint_id string, complaint_what_happened string, date_received string, company string, product string, state string",
    )
    rows = text.select_narratives(df).collect()
    assert [(r.complaint_id, r.narrative) for r in rows] == [("1", "text")]
    with pytest.raises(text.NoNarratives):
        text.select_narratives(df.filter("complaint_id <> '1'"))


def _scores(spark, lexicon, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "complaint_id string, narrative string")
    got = {r.complaint_id: r.sentiment_score for r in text.score_sentiment(df, lexicon).collect()}
    return [got[str(i)] for i in range(len(texts))]


def test_sentiment_rules(spark, data_root):
    lexicon = read_table(spark, f"{data_root}/sf0.01", "sentiment_lexicon")
    good, not_good, very_good, caps, bang, neutral, contrast = _scores(
        spark,
        lexicon,
        [
            "the service was good",
            "the service was not good",
            "the service was very good",
            "the service was GOOD today",
            "the service was good!!!",
            "the service was",
            "the service was good but the fees were bad",
        ],
    )
    assert good > 0 and not_good < 0 and very_good > good and caps > good and bang > good
    assert neutral == 0.0
    assert contrast < 0
    assert all(-1 <= s <= 1 for s in (good, not_good, very_good, caps, bang, contrast))


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(-0.05,), (0.0499,), (0.05,), (None,), (-0.0499,)], "s double")
    assert [r[0] for r in df.select(text.sentiment_label("s")).collect()] == ["Negative", "Neutral", "Positive", "Neutral", "Neutral"]


def python_tfidf(docs, stop, min_df, max_df_ratio, max_features):
    terms = {}
    for key, body in docs.items():
        toks = [t for t in re.findall(r"\w\w+", body) if t not in stop]
        terms[key] = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
    n = len(docs)
    df = Counter(t for ts in terms.values() for t in set(ts))
    total = Counter(t for ts in terms.values() for t in ts)
    kept = [t for t in df if min_df <= df[t] <= max_df_ratio * n]
    vocab = set(sorted(kept, key=lambda t: (-total[t], t))[:max_features])
    out = {}
    for key, ts in terms.items():
        tf = Counter(t for t in ts if t in vocab)
        w = {t: (1 + math.log(c)) * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out.update({(key, t): v / norm for t, v in w.items()})
    return out


def test_tfidf_matches_brute_force(spark):
    # made-up cleaned documents with repeated terms and stop words
    docs = {
        "1": "late fee charged late fee again",
        "2": "the late fee was charged twice",
        "3": "credit report shows wrong account",
        "4": "wrong account on credit report again",
        "5": "fee charged on credit report",
        "6": "x y the a",
    }
    stop = {"the", "was", "on", "a"}
    df = spark.createDataFrame(list(docs.items()), "complaint_id string, cleaned string")
    stop_df = spark.createDataFrame([(w,) for w in stop], "word string")
    vocab, weights = text.tfidf(df, stop_df, min_df=2, max_df_ratio=0.9, max_features=6)
    got = {(r.complaint_id, r.term): r.weight for r in weights.collect()}
    want = python_tfidf(docs, stop, 2, 0.9, 6)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    assert vocab.count() == 6


def test_topic_model_recovers_planted_topics(spark):
    # made-up documents: six disjoint vocabularies, twelve documents each, plus one unknown-only document
    vocabularies = [[f"t{g}w{i}" for i in range(8)] for g in range(6)]
    rows = []
    for g, words in enumerate(vocabularies):
        for d in range(12):
            body = " ".join(words[(d + j) % 8] for j in range(6))
            rows.append((f"g{g}d{d}", body))
    rows.append(("empty", "zzz qqq"))
    docs = spark.createDataFrame(rows, "complaint_id string, cleaned string")
    stop = spark.createDataFrame([], "word string")
    vocab, weights = text.tfidf(docs, stop, min_df=2, max_df_ratio=0.9, max_features=6000)
    model = topics.fit_topics(weights, vocab, k=6, max_iter=100, seed=42)
    assert all(b <= a * (1 + 1e-6) + 1e-9 for a, b in zip(model.losses, model.losses[1:]))
    assert (model.components >= 0).all()
    assigned = topics.assign_topics(model.transform(topics.document_matrix(weights))).collect()
    by_group = {}
    for r in assigned:
        by_group.setdefault(r.complaint_id.split("d")[0], set()).add(r.topic_id)
    assert all(len(s) == 1 for s in by_group.values())
    assert len({next(iter(s)) for s in by_group.values()}) == 6
    zero = spark.createDataFrame([("empty", [0.0] * 6)], topics.DOC_WEIGHTS_SCHEMA)
    assert topics.assign_topics(zero).first().topic_id == 0


def test_topic_keywords_and_assignment_ties(spark):
    terms = spark.createDataFrame(
        [(0, "b", 0.5), (0, "a", 0.5), (0, "c", 0.9), (0, "d", None), (1, "x", 0.1)], "topic_id int, term string, weight double"
    )
    got = {r.topic_id: r.topic_keywords for r in topics.topic_keywords(terms, n=2).collect()}
    assert got == {0: "c, a", 1: "x"}
    weights = spark.createDataFrame([("1", [0.2, 0.7, 0.7]), ("2", [0.0, 0.0, 0.0])], topics.DOC_WEIGHTS_SCHEMA)
    names = topics.names_frame(spark, ["zero", "one"])
    got = {r.complaint_id: (r.topic_id, r.topic_name) for r in topics.assign_topics(weights, names).collect()}
    assert got == {"1": (1, "one"), "2": (0, "zero")}


def test_batch_sums_equal_dense_products():
    # made-up documents: the second has no term
    h = np.array([[1.0, 0.0, 2.0], [0.5, 3.0, 0.0]])
    idx, val = pa.array([[0, 2], [], [1]], pa.list_(pa.int32())), pa.array([[1.0, 0.5], [], [2.0]], pa.list_(pa.float64()))
    w, _ = topics._solve_batch(pa.RecordBatch.from_arrays([idx, val], names=["idx", "val"]), h, h @ h.T, 200)
    dense = np.array([[1.0, 0.0, 0.5], [0.0, 0.0, 0.0], [0.0, 2.0, 0.0]])
    assert w == pytest.approx(topics.nnls_rows(dense @ h.T, h @ h.T, 200))
    assert (w[1] == 0).all()
