"""The ledger's named tables against the row-by-row reference, written after each date or after all."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import reference_close as ref
from ledgerloom.plans import jobs
from ledgerloom.plans.close import Ledger


def test_named_tables_hold_what_closing_row_by_row_leaves(spark, small_tables):
    ledger = Ledger.open(spark, small_tables)
    start, end = dt.date(2026, 3, 2), dt.date(2026, 3, 4)
    feeds = {f: [r.asDict() for r in ledger.feed(f).collect()] for f in "ABM"}
    opening = {f: [r.asDict() for r in ledger.backlogs[f].collect()] for f in "AB"}
    want, first = Counter(), ledger.rules[0].name
    for day in (start, start + dt.timedelta(days=1), end):
        out = ref.close_day(day, feeds, opening, ledger.rules)
        for table, pairs in (("ec_match", out["ab"]), ("cm_match", out["bm"])):
            for rule, date, left, right in pairs:
                want[table, date, left, right, None] += 1
                want[f"{table}_trace", date, left, right, rule] += 1
        loaded = {f: [dict(r, rule=None) for r in feeds[f] if r["txn_date"] == day and r["card"] is not None] for f in "AB"}
        ref.cascade(loaded, [ledger.rules[0]])
        for feed, table in (("A", "nm_experto"), ("B", "nm_cdav")):
            want.update((f"{table}_trace", r["txn_date"], r["id"], None, first) for r in loaded[feed] if r["rule"] is None)
        opening = {f: [{c: r.get(c) for c in ref.COLS} for r in out["open"][f]] for f in "AB"}
    for feed, table in (("A", "nm_experto"), ("B", "nm_cdav"), ("M", "nm_mov")):
        want.update((table, r["txn_date"], r["id"], None, None) for r in out["open"][feed])
    for dates_at_once in (60, 2):
        found = jobs.ledger_tables(spark, small_tables, start, end, dates_at_once=dates_at_once)
        assert Counter(tuple(r) for r in found.collect()) == want
