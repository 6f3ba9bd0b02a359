"""Exact comparison inside large families of texts that all resemble one another.

Members of a family share most of their shingles, so an index of shingles proposes nearly all
pairs of them. Here each member is described by its differences from the family's centre, the
shingles that more than half of the members have. With c shingles in the centre, L lacking and
A added ones, and o differences in common, two sets share c - L1 - L2 + o shingles. Similarity
is therefore a question of o alone.

The further two members are from the centre, the more differences they must have in common.
So members only meet at the rarest difference they share, and only if enough of their more
frequent ones are left there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dayloom.llm.scratch import Scratch

#: Smaller families are left to the index.
FAMILY_NODES = 64
#: A node joins a family only if it shares an index entry with it for each so many shingles.
#: Near copies share far more; others would only be found to differ from the centre. Pairs
#: with a node left out are decided by the index, so this changes no result.
SHINGLES_AN_ENTRY = 16
#: Rows with one hot key are dealt to so many shares of it.
SHARES = 64
#: Both members have enough differences left for what they must have in common.
CAN_MEET = "q_far <= p_reach AND p_far <= q_reach"


def join_few(rows: DataFrame, few: DataFrame, on: str, by: str) -> DataFrame:
    """Join on a key that many ``rows`` may have, but only one of ``few``, which is copied to all shares."""
    copies = few.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(by), F.lit(SHARES)).cast("int"))
    return dealt.join(copies, [on, "share"]).drop("share")


def find_families(apart: DataFrame) -> DataFrame:
    """(node, root, family) of nodes that may resemble many others.

    A node's index entries lead to several components. It takes the one that most nodes could
    take, so that alike nodes choose alike.
    """
    entries = apart.groupBy("node", "root", "size", F.col("low.root").alias("family")).agg(F.count("*").alias("entries"))
    open_to = entries.filter(SHINGLES_AN_ENTRY * F.col("entries") >= F.col("size")).select("node", "root", "family")
    popular = open_to.groupBy("family").agg(F.count("*").alias("nodes")).filter(F.col("nodes") >= FAMILY_NODES)
    choice = F.max(F.struct("nodes", "family"))["family"].alias("family")
    return join_few(open_to, popular, "family", "node").groupBy("node", "root").agg(choice)


def pairs_apart(
    rows: DataFrame, on: str, label: str, values: list[str], where: str, scratch: Scratch, name: str
) -> DataFrame:
    """(x, y, entries) for nodes of different ``label`` and root that share ``entries`` values of ``on``.

    x and y are structs of node and ``values``. Rows with the most frequent label of a value
    are only met by the others there, so that a large component is never paired with itself.
    Two rows count if ``where`` holds for their structs p and q; other columns are p_far, q_far and so on.
    """
    counts = rows.groupBy(on, label).agg(F.count("*").alias("n"))
    main = counts.groupBy(on).agg(F.max(F.struct("n", label))[label].alias("main"), F.count("*").alias("labels"))
    mixed = scratch.save(rows.join(main.filter("labels > 1").drop("labels"), on), name)
    scratch.free_shuffles()
    row = F.struct("node", *values)
    other = [c for c in rows.columns if c not in (on, label, "root", "node", *values)]
    x, y = (
        mixed.select(
            on, row.alias(end), F.col("root").alias(f"{end}_root"), F.col(label).alias(f"{end}_label"), "main",
            *(F.col(c).alias(f"{end}_{c}") for c in other),
        )
        for end in "pq"
    )
    once = (F.col("q_label") == F.col("main")) | (F.col("p.node") < F.col("q.node"))
    apart = (F.col("p_label") != F.col("q_label")) & (F.col("p_root") != F.col("q_root")) & once
    met = x.filter("p_label <> main").drop("main").join(y, on).filter(apart & F.expr(where))
    return met.groupBy(F.least("p", "q").alias("x"), F.greatest("p", "q").alias("y")).agg(F.count("*").alias("entries"))


def family_links(members: DataFrame, percent: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that connect all members of a family that similar pairs connect, and the members.

    ``members`` has node, root, family and the distinct shingles of each. Those that share less
    than half with the centre are no members after all: the returned (node, family) lack them.
    Members with one root are connected already. No pair needs its texts compared again.
    """
    sizes = members.groupBy("family").agg(F.count("*").alias("members"))
    counts = members.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle")
    often = counts.agg(F.count("*").alias("n")).filter(F.col("n") > FAMILY_NODES // 4)
    centre = (
        join_few(often, sizes, "family", "shingle")
        .filter("2 * n > members")
        .groupBy("family")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    centre = scratch.save(centre, "centres")
    lacking, added = F.array_except("centre", "shingles"), F.array_except("shingles", "centre")
    alike = (2 * F.size(lacking) <= F.size("centre")) & (2 * F.size(added) <= F.size("shingles"))
    differing = join_few(members, centre, "family", "node").filter(alike).select(
        "node",
        "root",
        "family",
        (100 * F.size(lacking) + percent * F.size(added)).cast("long").alias("far"),
        ((100 - percent) * F.size("centre")).cast("long").alias("room"),
        F.concat(lacking, added).alias("differences"),
    )
    differing = scratch.save(differing, "differences")

    def similar(far_a: Column, far_b: Column, room: Column, common: Column) -> Column:
        return (100 + percent) * common >= far_a + far_b - room

    nearest = differing.groupBy("family").agg(F.min(F.struct("far", "node", "root")).alias("nearest"))
    surely = similar(F.col("far"), F.col("nearest.far"), F.col("room"), F.lit(0))
    differing = join_few(differing, nearest, "family", "node").withColumn("linked", surely)
    differing = scratch.save(
        differing.withColumn("label", F.when(F.col("linked"), F.col("nearest.root")).otherwise(F.col("root"))), "placed"
    )
    to_nearest = differing.filter(F.col("linked") & (F.col("node") != F.col("nearest.node")))
    rows = scratch.save(_meeting_rows(differing, percent), "meeting")
    pairs = pairs_apart(rows, "difference", "label", [], CAN_MEET, scratch, "shared-differences")
    described = differing.select("node", "far", "room", "differences")
    both = (
        pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .join(described.toDF("a", "far_a", "room", "differences_a"), "a")
        .join(described.drop("room").toDF("b", "far_b", "differences_b"), "b")
    )
    common = F.size(F.array_intersect("differences_a", "differences_b"))
    close = both.filter(similar(F.col("far_a"), F.col("far_b"), F.col("room"), common))
    links = to_nearest.select(F.col("node").alias("a"), F.col("nearest.node").alias("b"))
    return scratch.save(links.union(close.select("a", "b")), "family-links"), differing.select("node", "family")


def _meeting_rows(differing: DataFrame, percent: int) -> DataFrame:
    """(node, root, label, difference, far, reach) where a member can meet a similar one.

    Members of different labels are similar if they have (far_a + far_b - room) / (100 + percent)
    differences in common, which is more than none. At the rarest of these, both must have as
    many left, that one included; ``reach`` is how far the other may be for that.
    """
    rows = differing.select("node", "root", "label", "far", "room", "family", F.explode("differences").alias("shingle"))
    rows = rows.withColumn("difference", F.xxhash64("family", "shingle")).drop("family", "shingle")
    shared = rows.groupBy("difference").agg(F.count("*").alias("n")).filter("n > 1")
    left = F.row_number().over(W.partitionBy("node").orderBy(F.desc("n"), "difference"))
    reach = (100 + percent) * left - F.col("far") + F.col("room")
    rows = rows.join(shared, "difference").withColumn("reach", reach).drop("n", "room")
    bounds = rows.groupBy("difference").agg(F.min("far").alias("nearest"), F.max("reach").alias("furthest"))
    return rows.join(bounds, "difference").filter("nearest <= reach AND far <= furthest").drop("nearest", "furthest")
