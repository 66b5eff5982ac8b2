"""Reports against brute-force versions on small inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans import jobs, reports
from ledgerloom.plans.close import Ledger


def _union_find_families(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_card_families_equal_union_find(spark, small_tables):
    got = {r["card"]: r["family"] for r in jobs.card_families(spark, small_tables).collect()}
    ledger = Ledger.open(spark, small_tables)
    nodes, edges = set(), []
    for df in (ledger.feed("A"), ledger.feed("B"), ledger.backlogs["A"], ledger.backlogs["B"]):
        for r in df.collect():
            usable = {c: r[c] for c in ("card", "reissued_card", "parent_card") if r[c] not in (None, "")}
            nodes.update(usable.values())
            for alt in ("reissued_card", "parent_card"):
                if "card" in usable and alt in usable:
                    edges.append((usable["card"], usable[alt]))
    assert got == _union_find_families(edges, nodes)


def test_audit_sample_is_reproducible_and_stratum_blind(spark):
    # Made-up open items for the test.
    rows = [("A", i, f"c{i % 7}", dt.date(2026, 3, 1 + i % 3), Decimal(i), None, None) for i in range(400)]
    df = spark.createDataFrame(rows, "feed string, id bigint, card string, txn_date date, amount decimal(18,2), "
                                     "reissued_card string, parent_card string")
    first = sorted(r["id"] for r in reports.audit_sample(df, 0.25, 11).collect())
    again = sorted(r["id"] for r in reports.audit_sample(df.repartition(7), 0.25, 11).collect())
    assert first == again and 50 < len(first) < 150


def test_top_open_cards_breaks_ties_by_card(spark):
    # Made-up open items for the test.
    rows = [("A", 1, "b", None, Decimal("5.00"), None, None), ("B", 2, "a", None, Decimal("5.00"), None, None),
            ("M", 3, "c", None, Decimal("9.00"), None, None), ("A", 4, None, None, Decimal("99.00"), None, None)]
    df = spark.createDataFrame(rows, "feed string, id bigint, card string, txn_date date, amount decimal(18,2), "
                                     "reissued_card string, parent_card string")
    got = [(r["rank"], r["card"]) for r in reports.top_open_cards(df, 2).collect()]
    assert got == [(1, "c"), (2, "a")]


def test_weekly_cards_merged_from_daily_sketches_are_close(spark, small_tables):
    rows = jobs.union_mapped(spark, small_tables).where("txn_date IS NOT NULL AND card IS NOT NULL")
    week = F.date_trunc("week", "txn_date").cast("date").alias("week")
    exact = {(r["feed"], r["week"]): r["n"] for r in rows.groupBy("feed", week).agg(F.countDistinct("card").alias("n")).collect()}
    found = {(r["feed"], r["week"]): r["cards"] for r in jobs.weekly_active_cards(spark, small_tables).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
