"""Mix sources to target weights by fitting each source's word budget exactly by length.

A source with target t and size s gives every document floor(t / s) times. The rest of its
budget is a subset-sum problem over the numbers of documents of each exact length: the
same share of every length is taken first, so the mix keeps the source's lengths, and
bounded-knapsack dynamic programming over the documents left fills what remains. Documents
of one length are interchangeable, so a seeded hash order picks them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dayloom.llm.scratch import Scratch
from dayloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MIX_PERCENT = 150
MAX_COPIES = 2
#: Documents of one source and length are told apart by so many hash ranges, so that no
#: task has to order all of them.
SLICES = 4096
#: Words that the dynamic program fits at most; what exceeds them is filled greedily.
FIT_WORDS = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target in words.

    Sources in code-point order, null last, weigh 5, 2, 1, 5, ... A target is the smaller of
    MAX_COPIES times the source's size and a common level times its weight; the level makes
    the targets sum to MIX_PERCENT of all words. Ordered by size per weight, a prefix of the
    sources reaches its limit and the others share the rest, which running sums settle. The
    table has one row per source.
    """
    by_name = W.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.array(*map(F.lit, WEIGHTS))[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))]
    weighed = sizes.withColumn("weight", weight).withColumn("full", F.col("source_size") * float(MAX_COPIES))
    everything = W.partitionBy()
    by_level = W.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, W.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * (MIX_PERCENT / 100)
    level = (budget - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    leveled = weighed.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))
    common = F.max(open_level).over(everything)
    return leveled.select(
        "source", "source_size", F.least("full", F.coalesce(common * F.col("weight"), F.col("full"))).alias("target")
    )


def fit_budget(length: np.ndarray, count: np.ndarray, budget: float) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest ``budget``.

    ``length`` has distinct positive values. No count is exceeded.
    """
    total = float((length * count).sum())
    if budget <= 0 or not total:
        return np.zeros_like(count)
    if budget >= total:
        return count.copy()
    take = np.floor(count * (budget / total)).astype(np.int64)
    rest = int(round(budget - float((length * take).sum())))
    for i in np.argsort(-length, kind="stable"):
        if rest <= FIT_WORDS:
            break
        more = min(int(count[i] - take[i]), (rest - FIT_WORDS) // int(length[i]) + 1, rest // int(length[i]))
        take[i] += more
        rest -= more * int(length[i])
    return take + _fill(length, count - take, rest)


def _fill(length: np.ndarray, left: np.ndarray, rest: int) -> np.ndarray:
    """Bounded knapsack: documents among ``left`` whose words sum as near to ``rest`` as possible.

    ``first[w]`` is the item that first reached sum w and ``used[w]`` how many of it that sum
    takes; walking back from the best sum recovers the counts. The sums go up to ``rest``
    plus half the longest length worth trying, since a slight excess may be nearest.
    """
    take = np.zeros_like(left)
    if rest <= 0:
        return take
    top = 2 * rest
    first = np.full(top + 1, -1, np.int64)
    first[0] = len(length)
    for i in np.flatnonzero((left > 0) & (length <= top)):
        step = int(length[i])
        used = 0
        fresh = np.flatnonzero(first >= 0)
        while used < left[i] and len(fresh):
            fresh = fresh[fresh + step <= top] + step
            fresh = fresh[first[fresh] < 0]
            first[fresh] = i
            used += 1
        if first[rest] >= 0:
            break
    sums = np.flatnonzero(first >= 0)
    at = int(sums[np.argmin(np.abs(sums - rest))])
    while at:
        take[first[at]] += 1
        at -= int(length[first[at]])
    return take


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    """For one source: whole copies of every document, and how many of each length once more."""
    rows = rows.sort_values("size", ignore_index=True)
    size, target = float(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    whole = min(MAX_COPIES, int(target // size)) if size else 0
    length, count = rows["size"].to_numpy(np.int64), rows["count"].to_numpy(np.int64)
    once = np.zeros_like(count)
    if whole < MAX_COPIES and size:
        some = length > 0
        once[some] = fit_budget(length[some], count[some], target - whole * size)
    return pd.DataFrame({"source": rows["source"], "size": length, "whole": whole, "once": once,
                         "source_size": rows["source_size"], "target": target})


def mix_sources(df: DataFrame, keep: list[str], seed: int = 0) -> DataFrame:
    """Every row of ``df`` (its ``keep`` columns as struct ``row``) with its size and copies.

    The text's words count, null text has none; a null source is a source of its own.
    Repeated rows are documents of their own. The hash order depends on ``seed``, the id and
    the text only, so reruns agree. A source's table of lengths has one row per distinct
    length, which the longest text bounds.
    """
    slice_of = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.col("source")), F.lit(SLICES))
    rows = df.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
        F.col("doc_id").alias("id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        slice_of.alias("slice"),
    )
    scratch = Scratch(df.sparkSession, "mixing")
    if "text" not in keep:
        rows = scratch.save(rows, "sizes")
    groups = scratch.save(rows.groupBy("source", "size", "slice").count(), "lengths")
    lengths = groups.groupBy("source", "size").agg(F.sum("count").alias("count"))
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")))
    plan = (
        lengths.alias("l")
        .join(targets.alias("t"), F.expr("l.source <=> t.source"))
        .select("l.source", "size", "count", "source_size", "target")
        .groupBy("source")
        .applyInPandas(_plan_source, "source string, size long, whole int, once long, source_size long, target double")
    )
    earlier = W.partitionBy("source", "size").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    ranged = groups.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    quota = scratch.save(
        ranged.alias("r")
        .join(plan.alias("p"), F.expr("r.source <=> p.source AND r.size = p.size"))
        .selectExpr(
            "r.source AS q_source", "r.size AS q_size", "slice AS q_slice", "source_size", "target", "whole",
            "once - before AS left",
        ),
        "quota",
    )
    matches = (
        F.col("source").eqNullSafe(F.col("q_source"))
        & (F.col("size") == F.col("q_size"))
        & (F.col("slice") == F.col("q_slice"))
    )
    order = W.partitionBy("q_source", "q_size", "q_slice").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id")
    picked = rows.join(quota, matches).withColumn("rank", F.row_number().over(order))
    return picked.select(
        "row", "size", "source_size", "target", (F.col("whole") + (F.col("rank") <= F.col("left")).cast("int")).alias("copies")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the words that the mix takes from it, repeats counted."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, ["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    mixed = mix_sources(docs, docs.columns).filter("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
