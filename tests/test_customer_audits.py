"""Identities, history, reconciliation and late changes of customers, on rows made up for these tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from dayloom.operators import history, identities, reconciliation
from dayloom.operators.customers import clean_customers, tier_table
from dayloom.plans import customer_etl, source_audits
from dayloom.plans.ingest_jobs import merge_sources_job
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import RAW_CUSTOMERS

from oracle import assert_same, duck

CLEAN = "id long, email string, phone string"


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def persons(rows):
    """id -> (smallest id of the person, number of ids), by merging sets."""
    groups, by_contact = {i: {i} for i, _, _ in rows}, defaultdict(list)
    for i, email, phone in rows:
        if email is not None:
            by_contact["e", email.lower().rstrip("\n")].append(i)
        if phone is not None and 7 <= len(phone) <= 15:
            by_contact["p", phone].append(i)
    for ids in by_contact.values():
        for other in ids[1:]:
            a, b = groups[ids[0]], groups[other]
            if a is not b:
                small, large = sorted((a, b), key=len)
                large |= small
                for i in small:
                    groups[i] = large
    return {i: (min(g), len(g)) for i, g in groups.items()}


def linked(spark, rows, folder):
    found = identities.link_customers(spark.createDataFrame(rows, CLEAN).repartition(5), folder)
    assert found.columns == ["id", "person_id", "ids_of_person"]
    rows = found.collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.person_id, r.ids_of_person) for r in rows}


def test_ids_are_linked_by_email_and_phone(spark, scratch_dir):
    rows = [
        (9, "A@x.com", None), (4, "a@X.com\n", "5551234"), (7, None, "5551234"), (-2, "b@x.com", "123456"),
        (3, None, "123456"), (5, None, ""), (6, None, ""), (8, None, "1" * 16), (10, None, "1" * 16), (11, "b@x.com", None),
    ]
    expected = {9: (4, 3), 4: (4, 3), 7: (4, 3), -2: (-2, 2), 11: (-2, 2)}
    assert linked(spark, rows, scratch_dir) == expected | {i: (i, 1) for i in (3, 5, 6, 8, 10)} == persons(rows)


def test_a_long_chain_is_one_person(spark, scratch_dir):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    rows = [(ids[i], f"e{i // 2}@x.com", f"{10**7 + (i + 1) // 2}") for i in range(1000)]
    assert set(linked(spark, rows, scratch_dir).values()) == {(0, 1000)}


def test_half_of_all_ids_share_an_email(spark, scratch_dir):
    r = random.Random(2)
    rows = [(i, "shared@x.com" if i % 2 else f"{r.randrange(900)}@x.com", f"{10**8 + r.randrange(4000)}") for i in range(2000)]
    assert linked(spark, rows, scratch_dir) == persons(rows)


def test_identities_of_all_sources(spark, sf0001):
    got = source_audits.link_customer_identities_job(spark, sf0001).collect()
    clean = clean_customers(merge_sources_job(spark, sf0001)).select("id", "email", "phone")
    assert {r.id: (r.person_id, r.ids_of_person) for r in got} == persons([tuple(r) for r in clean.collect()])


def test_no_customers_no_persons(spark, scratch_dir):
    assert linked(spark, [], scratch_dir) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_same(customer_etl.customer_history_job(spark, data), duck(data), reference_sql("customer_history"))


def test_history_joins_equal_neighbours(spark):
    nan = float("nan")
    rows = [
        (1, "A", None, "5 5", at(1), at(1), "active", nan),
        (1, "A", None, "55", at(2), at(3), "active", nan),
        (1, "A", "a@b.co", "55", at(1), at(3, 1), "active", nan),
        (1, "A", None, "55", at(1), at(9), "active", nan),
        (1, "A", None, "55", at(1), at(9), "deleted", None),
        (1, "A", None, "55", at(1), at(9), "deleted", None),
        (2, None, None, None, None, at(1), None, None),
        (2, "later", None, None, None, None, None, None),
        (None, "B", None, None, None, at(1), None, 1.0),
    ]
    found = history.customer_history(spark.createDataFrame(rows, RAW_CUSTOMERS), tier_table(spark))
    assert found.columns == [
        "id", "name", "email", "phone", "status", "value", "tier_name", "customer_segment", "valid_from", "valid_to"
    ]
    spans = sorted((r.id, r.valid_from, r.valid_to, r.email, r.customer_segment) for r in found.collect())
    assert spans == [
        (1, at(1), at(3, 1), None, "high_value"),
        (1, at(3, 1), at(9), "a@b.co", "high_value"),
        (1, at(9), None, None, "high_value"),
        (2, at(1), None, None, "low_value"),
    ]


def test_sources_are_compared_as_cleaned(spark):
    nan = float("nan")
    row = lambda source, i, name="A", email="a@b.co", phone="55", status="active", value=1.0, day=1: (
        source, i, name, email, phone, at(1), at(day), status, value
    )
    rows = [
        row("api", 1, phone="5-5", status="gone"), row("database", 1, status=None), row("database", 1, status=None),
        row("files", 2, day=2), row("files", 2, name="old"), row("api", 2, name=None, email="bad", day=1),
        row("database", 3, value=nan), row("files", 3, value=nan), row("api", 3, value=nan),
        row("api", 4), row("database", None),
    ]
    schema = "source_name string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_CUSTOMERS)
    found = reconciliation.reconcile_sources(spark.createDataFrame(rows, schema).repartition(4))
    assert {r.id: tuple(r)[1:] for r in found.collect()} == {
        1: (["database", "api"], "database", []),  # "55" sorts above "5-5"
        2: (["api", "files"], "files", ["name", "email"]),
        3: (["database", "api", "files"], "database", []),
        4: (["api"], "api", []),
    }


def test_every_id_is_reconciled(spark, sf0001):
    """Against the winners that cleaning picks for each source, and for all of them."""
    merged = merge_sources_job(spark, sf0001)
    norm = lambda v: "NaN" if v != v else v
    state = lambda r: [norm(r[c]) for c in history.STATE_COLUMNS]
    per = defaultdict(dict)
    for r in clean_customers(merged, per=("source_name",)).collect():
        per[r.id][r.source_name] = r
    best = {r.id: r for r in clean_customers(merged).collect()}
    found = source_audits.reconcile_sources_job(spark, sf0001).collect()
    assert len(found) == len(per)
    for r in found:
        own = [s for s in reconciliation.SOURCES if s in per[r.id]]
        columns = zip(history.STATE_COLUMNS, *(state(per[r.id][s]) for s in own))
        assert (r.sources, r.differing_columns) == (own, [c for c, *values in columns if len(set(values)) > 1])
        assert per[r.id][r.newest_source].updated_at == best[r.id].updated_at
        assert state(per[r.id][r.newest_source]) == state(best[r.id])


def test_changes_that_came_after_their_load(spark):
    rows = [
        (1, at(2), at(2, 2)),  # at midnight: the load of day 2, in time
        (1, at(2, 0, 1), at(3, 2, 1)),  # a minute late for the load of day 3
        (1, at(2, 0, 1), at(9)),
        (2, at(2, 5), at(8)),
        (2, at(2, 6), at(7)),
        (3, at(2, 5), at(3)),
        (3, at(2, 5), at(8)),  # told again
        (4, at(20), at(20, 2, 1)),
        (None, at(2), at(9)),
        (5, None, at(9)),
    ]
    found = reconciliation.missed_changes(spark.createDataFrame(rows, "id long, updated_at timestamp, arrived_at timestamp"))
    assert sorted(map(tuple, found.collect())) == [(dt.date(2024, 1, 3), 3, 2, at(8)), (dt.date(2024, 1, 20), 1, 1, at(20, 2, 1))]


def test_loads_to_rerun(spark, sf0001):
    days = source_audits.loads_to_rerun_job(spark, sf0001).collect()
    assert days and max(Counter(r.run_date for r in days).values()) == 1
    assert all(r.missed_changes >= r.customers > 0 for r in days)
    assert all(r.last_arrival > dt.datetime.combine(r.run_date, dt.time(2)) for r in days)
