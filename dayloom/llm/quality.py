"""Quality filter by weak supervision: rules vote or abstain, and EM weighs the votes.

Every rule looks at one measure of a text and votes good (1), bad (-1) or abstains (0).
Expectation-maximisation over the counts of vote patterns estimates how often each rule is
right about good and about bad texts, without any labels; a text's posterior probability
of being good then decides. One odd measure no longer rejects a text that the other rules
find good. Everything runs as Spark expressions; the driver sees only the counts of vote
patterns, of which there are at most 3 ** len(RULES).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.scratch import Scratch
from dayloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_POSTERIOR = 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of three that occurs more than once."""

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def starts(pairs: Column) -> Column:
        same = F.filter(
            pairs, lambda p, i: (p.h == F.get(pairs, i - 1).h) | (p.h == F.get(pairs, i + 1).h)
        )
        return F.sort_array(F.transform(same, lambda p: p.i))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _let(_let(pairs, starts), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeats)

    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1,
        F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)),
    )
    return _let(windows, count).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    kept = lambda characters: F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    from_words = _let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")),
    )
    from_lines = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        from_words.alias("words"),
        from_lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        kept("#*$%&|<>").alias("n_symbols"),
        kept(r"\p{Lu}").alias("n_capitals"),
        kept("!?").alias("n_shouts"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{M}\x20\x09-\x0D]+", "")).cast("long").alias("n_marks"),
    )


MEASURES = {
    "n_words": "m.words.n_words",
    "word_chars": "m.word_chars",
    "n_symbols": "m.n_symbols",
    "n_dup_lines": "m.lines.n_dup_lines",
    "n_repeat_words": "m.words.n_repeat_words",
    "n_lines": "m.lines.n_lines",
    "n_capitals": "m.n_capitals",
    "n_shouts": "m.n_shouts",
    "n_marks": "m.n_marks",
}


def _vote(good: str, bad: str) -> str:
    return f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END"


#: Rule name: SQL over the measures. Between its two limits a rule abstains. Each kind of fault
#: needs rules that see it in different ways: estimation trusts a rule that others confirm.
RULES = {
    "length": _vote("n_words >= 100", "n_words < 20"),
    "word_length": _vote("word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words"),
    "symbols": _vote("50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "symbol_share": _vote("200 * n_symbols <= word_chars", "33 * n_symbols > word_chars"),
    "letters": _vote("10 * n_marks <= word_chars", "6 * n_marks > word_chars"),
    "repeated_lines": _vote("n_lines > 3 AND 20 * n_dup_lines <= n_lines", "10 * n_dup_lines > 3 * n_lines"),
    "repeated_words": _vote("20 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
    "capitals": _vote("10 * n_capitals <= word_chars", "3 * n_capitals > word_chars"),
    "shouting": _vote("50 * n_shouts <= n_words", "10 * n_shouts > n_words"),
}


def with_votes(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``df`` in a struct ``row``, with the measures and votes of its text."""
    row = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
    measured = df.select(row, text_measures(F.col("text")).alias("m"))
    flat = measured.select("row", *(F.col(path).alias(name) for name, path in MEASURES.items()))
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    votes = [F.expr(sql).cast("int").alias(f"vote_{name}") for name, sql in RULES.items()]
    return flat.select("*", base.alias("base_failed"), *votes)


def fit_accuracies(patterns: list[tuple[list[int], int]], rounds: int = 100) -> dict[str, list[float]]:
    """EM over (votes, number of texts): the share of good texts and each rule's accuracies.

    Returns ``prior`` and, by rule, how often a vote is right on good texts (``on_good``) and
    on bad ones (``on_bad``). Good texts pass nearly every rule, while bad ones fail only the
    rules for their own fault, so these start at 0.9 and 0.4. Ten imagined votes at those rates
    keep "good" meaning what the rules call good, even where few texts vote.
    """
    n = len(RULES)
    on_good, on_bad, prior = [0.9] * n, [0.4] * n, 0.8
    for _ in range(rounds):
        right = [[9.0, 10.0, 4.0, 10.0] for _ in range(n)]
        good_total, total = 8.0, 10.0
        for votes, count in patterns:
            p = posterior(votes, prior, on_good, on_bad)
            good_total += p * count
            total += count
            for r, vote in zip(right, votes):
                if vote:
                    r[0] += p * count * (vote > 0)
                    r[1] += p * count
                    r[2] += (1 - p) * count * (vote < 0)
                    r[3] += (1 - p) * count
        before = [prior, *on_good, *on_bad]
        prior = min(0.99, max(0.01, good_total / total))
        on_good = [min(0.995, max(0.55, r[0] / r[1])) for r in right]
        on_bad = [min(0.995, max(0.02, r[2] / r[3])) for r in right]
        if max(abs(a - b) for a, b in zip(before, [prior, *on_good, *on_bad])) < 1e-6:
            break
    return {"prior": [prior], "on_good": on_good, "on_bad": on_bad}


def posterior(votes: list[int], prior: float, on_good: list[float], on_bad: list[float]) -> float:
    odds = math.log(prior / (1 - prior))
    for vote, a, b in zip(votes, on_good, on_bad):
        if vote > 0:
            odds += math.log(a / (1 - b))
        elif vote < 0:
            odds += math.log((1 - a) / b)
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def fit_rules(voted: DataFrame) -> dict[str, list[float]]:
    """Estimate the rules' accuracies from all texts that the base limits don't settle."""
    columns = [f"vote_{name}" for name in RULES]
    counts = voted.filter("NOT base_failed").groupBy(*columns).count().collect()
    return fit_accuracies(sorted(([row[c] for c in columns], row["count"]) for row in counts))


def probability_good(model: dict[str, list[float]]) -> Column:
    odds = F.lit(math.log(model["prior"][0] / (1 - model["prior"][0])))
    for name, a, b in zip(RULES, model["on_good"], model["on_bad"]):
        vote = F.col(f"vote_{name}")
        weight = F.when(vote > 0, math.log(a / (1 - b))).when(vote < 0, math.log((1 - a) / b)).otherwise(0.0)
        odds = odds + weight
    return 1 / (1 + F.exp(-odds))


def verdict(voted: DataFrame) -> DataFrame:
    """``voted`` with quality, the posterior probability of a good text, and kept."""
    scored = voted.withColumn("quality", probability_good(fit_rules(voted)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= MIN_POSTERIOR))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, probability of good quality and verdict for every document.

    A null or empty text has no words and fails the base limits. Repeated rows each get
    their own result; an empty table gives an empty one.
    """
    docs = read_table(spark, data_dir, "documents")
    voted = Scratch(spark, "quality").save(with_votes(docs, ["doc_id"]), "votes")
    return verdict(voted).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality", *(f"vote_{name}" for name in RULES),
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base limits and are probably good, unchanged.

    They are stored with their votes, so that each text is measured once: the estimate reads
    only the votes, and the verdict goes back to the same rows.
    """
    voted = Scratch(docs.sparkSession, "quality").save(with_votes(docs, docs.columns), "votes")
    return verdict(voted).filter("kept").select("row.*")
