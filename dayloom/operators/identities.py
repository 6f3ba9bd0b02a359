"""Which customer ids are the same person: connected components over shared contact data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.customers import DEFAULT_STATUS
from dayloom.operators.customers import VERSION_ORDER
from dayloom.sources.store import SnapshotTable

# Shorter or longer digit strings are no phone numbers that tell a person.
PHONE_DIGITS = (7, 15)


def contacts(clean: DataFrame) -> DataFrame:
    """(id, contact) for each email and phone of cleaned customers that can identify a person.

    Emails count without regard to case and a trailing newline.
    """
    email = F.lower(F.replace("email", F.lit("\n"), F.lit("")))
    phone = F.when(F.length("phone").between(*PHONE_DIGITS), F.col("phone"))
    both = F.array_compact(F.array(F.concat(F.lit("email:"), email), F.concat(F.lit("phone:"), phone)))
    return clean.select("id", F.explode(both).alias("contact"))


def first_links(held: DataFrame) -> DataFrame:
    """(id, to): each id linked to the smallest one that shares a contact with it.

    A contact of n ids gives n - 1 links, never all pairs, and its minimum is combined in
    every map task, so a contact held by half of all ids is no larger than others.
    """
    smallest = held.groupBy("contact").agg(F.min("id").alias("to"), F.max("id").alias("_last"))
    shared = smallest.filter(F.col("to") < F.col("_last")).drop("_last")
    return held.join(shared, "contact").filter("id > to").select("id", "to").distinct()


def connect(links: DataFrame, root: str) -> DataFrame:
    """(id, to) with every id linked straight to the smallest id that its ``links`` lead to.

    Each pass links all neighbours of an id to the smallest of them, and then each id to the
    smallest neighbour of the one that it is linked to. This halves the length of chains at
    least, so a chain of n ids takes about log2(n) passes. Every pass is stored: a lost
    executor costs a re-read, and plans stay small. Ids are never gathered by person.
    """
    spark = links.sparkSession
    table = lambda name: SnapshotTable(spark, root, name)
    links, passes = table("links-0").write(links.withColumn("moved", F.lit(True))), 0
    while True:
        lowest = table(f"lowest-{passes}").write(links.groupBy("id").agg(F.min("to").alias("low"), F.count("*").alias("links")))
        several = lowest.filter("links > 1").select("id", "low")
        if several.isEmpty() and links.filter("moved").isEmpty():
            return links.select("id", "to")
        # Of several neighbours, the others are linked to the smallest one too.
        others = links.join(several, "id").filter("to > low").select(F.col("to").alias("id"), F.col("low").alias("to"))
        near = table(f"near-{passes}").write(lowest.select("id", F.col("low").alias("to")).union(others).distinct())
        further = near.groupBy(F.col("id").alias("to")).agg(F.min("to").alias("low"))
        passes += 1
        links = table(f"links-{passes}").write(
            near.join(further, "to", "left")
            .groupBy("id", F.coalesce("low", "to").alias("to"))
            .agg(F.max(F.col("low").isNotNull()).alias("moved"))
        )


def link_customers(clean: DataFrame, root: str) -> DataFrame:
    """(id, person_id, ids_of_person) for each of the cleaned customers.

    Ids that share an email or a phone are one person, and so are ids linked by others in
    between. ``person_id`` is the person's smallest id. Steps are stored below ``root``.
    """
    held = SnapshotTable(clean.sparkSession, root, "contacts").write(contacts(clean))
    linked = connect(first_links(held), root)
    sizes = linked.groupBy(F.col("to").alias("person_id")).agg((F.count("*") + 1).alias("ids_of_person"))
    persons = clean.select("id").join(linked, "id", "left").select("id", F.coalesce("to", "id").alias("person_id"))
    return persons.join(sizes, "person_id", "left").select(
        "id", "person_id", F.coalesce("ids_of_person", F.lit(1)).cast("long").alias("ids_of_person")
    )


def golden_customers(clean: DataFrame, persons: DataFrame, transactions: DataFrame) -> DataFrame:
    """One record per person: their ids, their best contact data and all that they spent.

    ``persons`` has the ``id`` and ``person_id`` of every cleaned customer. Name, email, phone
    and status each come from the person's newest record that has one; an empty phone and
    the status ``unknown`` are none. Transactions of other ids are left out.

    Transactions are summed per customer before they meet a person. Only ``ids`` grows
    with the number of a person's ids.
    """
    record = F.struct(*VERSION_ORDER)
    best = lambda column, has: F.max(F.when(has, record))[column].alias(column)
    spent = transactions.groupBy(F.col("customer_id").alias("id")).agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("total_amount")
    )
    customers = clean.join(persons.select("id", "person_id"), "id").join(spent, "id", "left")
    return customers.groupBy("person_id").agg(
        F.sort_array(F.collect_set("id")).alias("ids"),
        best("name", F.col("name").isNotNull()),
        best("email", F.col("email").isNotNull()),
        best("phone", F.col("phone") != ""),
        F.coalesce(best("status", F.col("status") != DEFAULT_STATUS), F.lit(DEFAULT_STATUS)).alias("status"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.sum("total_amount").alias("total_amount"),
    )
