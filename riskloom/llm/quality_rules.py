"""Text quality by rules that vote, weighted by how reliable each rule turns out to be."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Each rule: a share, and the bounds up to which it speaks for quality and from which it speaks against it.
#: In between, and for texts too short to judge, it abstains.
RULES = {
    "repeats": ("n_repeat_words / n_words", 0.1, 0.4),
    "few_distinct_words": ("1 - n_distinct / n_words", 0.6, 0.8),
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "dup_lines": ("n_dup_lines / n_lines", 0.1, 0.5),
    "capitals": ("n_capitals / word_chars", 0.1, 0.3),
    "signs": ("n_exclamations / n_words", 0.02, 0.2),
}
LEAST_WORDS = 20
#: The largest share of good texts that a rule may be taken to speak against.
FALSE_ALARMS = 0.02


def with_measures(docs: DataFrame) -> DataFrame:
    """Add counts over every whole text, null texts counting as empty; needs the column text, which stays.

    n_words; word_chars (code points in words); n_symbols (characters of #*$%&|<>);
    n_lines (lines with a word) and n_dup_lines (those equal to an earlier one);
    n_repeat_words (words in windows of three words that the text has at least twice);
    n_distinct (words), n_capitals (A-Z) and n_exclamations.
    """
    whole = F.coalesce("text", F.lit(""))
    df = docs.withColumns(
        {
            "words": F.array_remove(F.split(whole, BLANKS, -1), ""),
            "lines": F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD)),
        }
    )
    df = df.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_distinct": F.size(F.array_distinct("words")).cast("long"),
            "n_capitals": F.length(F.regexp_replace(whole, "[^A-Z]+", "")).cast("long"),
            "n_exclamations": F.regexp_count(whole, F.lit("!")).cast("long"),
            # Shifted copies of the words line up each window's words, so no window looks anything up.
            "windows": F.when(
                F.size("words") >= 3,
                F.transform(
                    F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"), F.slice("words", 3, F.size("words")).alias("c")),
                    lambda words, place: F.struct(F.xxhash64(words["a"], words["b"], words["c"]).alias("hash"), place.alias("place"), words["c"].isNotNull().alias("full")),
                ),
            ).otherwise(F.array()),
        }
    )
    df = df.withColumn("windows", F.array_sort(F.filter("windows", lambda window: window["full"])))
    # Sorted, equal windows are neighbours: compare each with the one before and after it.
    neighbours = F.zip_with(
        F.zip_with("windows", F.concat(F.array(F.lit(None)), F.col("windows")), lambda own, before: F.struct(own.alias("own"), before.alias("before"))),
        F.slice("windows", 2, F.size("windows") + 1),
        lambda pair, after: F.struct(pair["own"]["place"].alias("place"), (pair["own"]["hash"].eqNullSafe(pair["before"]["hash"]) | pair["own"]["hash"].eqNullSafe(after["hash"])).alias("repeated")),
    )
    df = df.withColumn("repeats", F.array_sort(F.transform(F.filter(neighbours, lambda window: window["repeated"] & window["place"].isNotNull()), lambda window: window["place"])))
    covered = F.zip_with("repeats", F.slice("repeats", 2, F.size("repeats") + 1), lambda place, following: F.least(F.lit(3), F.coalesce(following - place, F.lit(3))))
    df = df.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda total, words: total + words).cast("long"))
    return df.drop("words", "lines", "windows", "repeats")


def votes() -> Column:
    """One sign per rule: + for quality, - against it, 0 for abstaining."""

    def vote(share: str, good: float, bad: float) -> Column:
        value = F.expr(share)
        return F.when(F.col("n_words") < LEAST_WORDS, "0").when(value <= good, "+").when(value >= bad, "-").otherwise("0")

    return F.concat(*[vote(*rule) for rule in RULES.values()])


def learn_quality(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Posterior probability of quality for each pattern of votes, from their counts alone.

    Faulty texts seldom have all faults, so there is one class of good texts and one class
    of faulty texts per rule. Expectation-maximisation starts with the patterns without a
    vote against quality as good, and the others as faulty in the way their votes say. It
    estimates how large each class is and how each rule votes on it, which are the rules'
    accuracies, with counts smoothed by one text. A rule is never believed to speak against
    more than FALSE_ALARMS of the good texts, or a common fault could pass for good.
    """
    rules = range(len(RULES))
    belief = {}
    for pattern in patterns:
        against = [rule for rule in rules if pattern[rule] == "-"]
        belief[pattern] = [float(not against), *[(rule in against) / max(1, len(against)) for rule in rules]]
    total = sum(patterns.values())
    for _ in range(rounds):
        weights = []
        for side in range(len(RULES) + 1):
            size = 1 + sum(belief[pattern][side] * count for pattern, count in patterns.items())
            rates = []
            for rule in rules:
                seen = {"+": 0.5, "-": 0.5}
                for pattern, count in patterns.items():
                    if pattern[rule] in seen:
                        seen[pattern[rule]] += belief[pattern][side] * count
                against = seen["-"] / sum(seen.values())
                if side == 0:
                    against = min(against, FALSE_ALARMS)
                rates.append({"+": math.log(1 - against), "-": math.log(against), "0": 0.0})
            weights.append((math.log(size / (total + len(RULES) + 1)), rates))
        change = 0.0
        for pattern in patterns:
            logs = [start + sum(rates[rule][pattern[rule]] for rule in rules) for start, rates in weights]
            shares = [math.exp(value - max(logs)) for value in logs]
            new = [share / sum(shares) for share in shares]
            change = max(change, abs(new[0] - belief[pattern][0]))
            belief[pattern] = new
        if change < 1e-6:
            break
    return {pattern: shares[0] for pattern, shares in belief.items()}


def judge_quality(measured: DataFrame) -> DataFrame:
    """Posterior probability of quality for texts measured by with_measures.

    measured is a stored table. Every rule of RULES votes or abstains on every text. The
    patterns of votes, at most 3 to the power of the number of rules, are counted over all
    texts and learn_quality turns the counts into probabilities. Adds votes and quality,
    replacing columns of these names. With no rows the result is empty.
    """
    voted = measured.drop("quality").withColumn("votes", votes())
    counted = {row.votes: row["count"] for row in voted.groupBy("votes").count().orderBy("votes").collect()}
    learned = measured.sparkSession.createDataFrame(sorted(learn_quality(counted).items()), "votes string, quality double")
    return voted.join(F.broadcast(learned), "votes")
