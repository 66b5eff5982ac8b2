"""The daily close and the span close against hand-made and reference results."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden as g
import reference_close as ref
from ledgerloom.operators.settling import entering, settle
from ledgerloom.plans import jobs
from ledgerloom.plans.close import CloseStore, Ledger, ab_pairs, close_day, close_span
from ledgerloom.schemas import CONFORMED_SCHEMA
from ledgerloom.session import Scratch, work_folder


def _pairs_by_rule(close):
    out = {}
    for r in close.ab_pairs.collect():
        out.setdefault(r["rule"], set()).add((r["a_id"], r["b_id"]))
    for r in close.bm_pairs.collect():
        out.setdefault(r["rule"], set()).add((r["b_id"], r["m_id"]))
    return out


def test_golden_two_day_close(spark):
    fa, fb, fm = g.frames(spark)
    opening = {"A": spark.createDataFrame([], CONFORMED_SCHEMA), "B": spark.createDataFrame([], CONFORMED_SCHEMA)}
    for day in (g.D1, g.D2):
        loaded = {"A": fa.filter(F.col("txn_date") == day), "B": fb.filter(F.col("txn_date") == day),
                  "M": fm.filter((F.col("txn_date") == day) & F.col("card").isNotNull() & (F.col("card") != ""))}
        close = close_day(day, loaded, opening, g.DEFAULT_RULES, Scratch(spark))
        assert _pairs_by_rule(close) == g.EXPECTED_PAIRS[day]
        rows = close.open_items.collect()
        opened = {}
        for r in rows:
            opened.setdefault(r["feed"], set()).add(r["id"])
        assert opened == g.EXPECTED_OPEN[day]
        exc = close.exceptions.collect()
        assert {r["id"] for r in exc if r["reason"] == "rejected"} == g.EXPECTED_REJECTED[day]
        assert {r["id"] for r in exc if r["reason"] == "expired"} == g.EXPECTED_EXPIRED[day]
        status = Counter(r["status"] for r in close.status().collect())
        handled = len(loaded["A"].collect()) + len(loaded["B"].collect()) + len(loaded["M"].collect())
        assert sum(status.values()) == handled + sum(len(o.collect()) for o in opening.values())
        dates = {(r["a_id"], r["b_id"]): r["txn_date"] for r in close.ab_pairs.collect()}
        if day == g.D2:
            assert dates[(15, 115)] == g.D1 and dates[(6, 106)] == g.D2
        opening = {f: spark.createDataFrame([tuple(x[1:]) for x in rows if x["feed"] == f], CONFORMED_SCHEMA)
                   for f in "AB"}


def _random_rows(rng, n, id0, dates):
    # Made-up rows with the awkward values real feeds carry: NULL, '', padded cards, repeats.
    cards = ["c1", "c2", "c3", "", " c1", None]
    amounts = [Decimal("10.00"), Decimal("20.00"), None]
    rows = []
    for i in range(n):
        row = (id0 + i, rng.choice(cards), rng.choice(dates), rng.choice(amounts),
               rng.choice(cards + [None, None]), rng.choice(cards + [None, None]))
        rows.append(row)
        if rng.random() < 0.15:
            rows.append(row)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_round_cascade_equals_row_by_row_reference(spark, seed):
    rng = random.Random(seed)
    dates = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), None]
    a_rows, b_rows = _random_rows(rng, 40, 1, dates), _random_rows(rng, 40, 1000, dates)
    rules = [r for r in g.DEFAULT_RULES if r.feeds == frozenset("AB")]
    state = (entering(spark.createDataFrame(a_rows, CONFORMED_SCHEMA), "A", F.lit(dates[0]), True)
             .unionByName(entering(spark.createDataFrame(b_rows, CONFORMED_SCHEMA), "B", F.lit(dates[0]), True)))
    _, pairs = settle(state, rules, [dates[0]], Scratch(spark).folder)
    got = Counter((r["rule"], r["txn_date"], r["a_id"], r["b_id"]) for r in ab_pairs(pairs).collect())
    rows_with_card = [[r for r in rows if r[1] is not None] for rows in (a_rows, b_rows)]
    rows = {"A": [dict(zip(ref.COLS, r), rule=None) for r in rows_with_card[0]],
            "B": [dict(zip(ref.COLS, r), rule=None) for r in rows_with_card[1]]}
    want = Counter(ref.cascade(rows, rules))
    assert got == want


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_span_close_equals_reference_and_resumes(spark, small_tables):
    ledger = Ledger.open(spark, small_tables)
    start, end = dt.date(2026, 3, 2), dt.date(2026, 3, 4)
    store = CloseStore(spark, work_folder(spark, f"test-span-{uuid.uuid4().hex}"))
    close_span(ledger, start, dt.date(2026, 3, 3), store)
    close_span(ledger, start, end, store)           # resumes at the first unclosed date
    assert store.committed_dates() == [start, dt.date(2026, 3, 3), end]

    feeds = {f: _rows(ledger.feed(f)) for f in "ABM"}
    opening = {f: _rows(ledger.backlogs[f]) for f in "AB"}
    want_ab, want_bm, want_open, want_exc = Counter(), Counter(), Counter(), Counter()
    day = start
    while day <= end:
        out = ref.close_day(day, feeds, opening, ledger.rules)
        want_ab.update((day, *p) for p in out["ab"])
        want_bm.update((day, p[1], p[2], p[3]) for p in out["bm"])
        for feed, rows in out["open"].items():
            want_open.update((day, feed, *[r.get(c) for c in ref.COLS]) for r in rows)
        want_exc.update((day, f, r["id"], "rejected") for f, r in out["rejected"])
        want_exc.update((day, "B", r["id"], "expired") for r in out["expired"])
        opening = {f: [{c: r.get(c) for c in ref.COLS} for r in out["open"][f]] for f in "AB"}
        day += dt.timedelta(days=1)

    got_ab = Counter((r["run_date"], r["rule"], r["txn_date"], r["a_id"], r["b_id"])
                     for r in store.results("ab_pair").collect())
    got_bm = Counter((r["run_date"], r["txn_date"], r["b_id"], r["m_id"]) for r in store.results("bm_pair").collect())
    got_open = Counter((r["run_date"], r["feed"], *[r[c] for c in ref.COLS]) for r in store.results("open").collect())
    got_exc = Counter((r["run_date"], r["feed"], r["id"], r["reason"]) for r in store.results("exception").collect())
    assert got_ab == want_ab
    assert got_bm == want_bm
    assert got_open == want_open
    assert got_exc == want_exc


def _everything(store):
    pairs = Counter(tuple(r) for r in store.pairs().collect())
    return pairs, Counter(tuple(r) for r in store.final_rows().drop("until", "entered").collect())


def test_dates_can_be_closed_again_in_a_longer_ledger(spark, small_tables):
    ledger = Ledger.open(spark, small_tables)
    first, second, third = (dt.date(2026, 3, d) for d in (2, 3, 4))
    store = CloseStore(spark, work_folder(spark, f"test-again-{uuid.uuid4().hex}"))
    close_span(ledger, first, third, store)
    want = _everything(store)
    close_span(ledger, third, third, store, again=True)
    assert _everything(store) == want
    # Closing the second date again withdraws the third, whose opening items may have changed.
    close_span(ledger, second, second, store, again=True)
    assert store.committed_dates() == [first, second]
    assert {r["run_date"] for r in store.pairs().select("run_date").distinct().collect()} == {first, second}
    close_span(ledger, first, third, store)
    assert _everything(store) == want


def test_a_daily_run_reads_only_the_last_open_items(spark, small_tables):
    ledger = Ledger.open(spark, small_tables)
    store = CloseStore(spark, work_folder(spark, f"test-pruned-{uuid.uuid4().hex}"))
    days = [dt.date(2026, 3, d) for d in (2, 3, 4)]
    for day in days:
        close_span(ledger, day, day, store)
    opened = store.open_on(days[1])
    assert len({f.split("attempt=")[1].split("/")[0] for f in opened.inputFiles()}) == 1
    scan = next(line for line in opened._jdf.queryExecution().toString().splitlines() if "PartitionFilters: [" in line)
    assert "closed" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert store.last_before(days[0]) == dt.date(2026, 3, 1)
    want = Counter(tuple(r) for f in ("A", "B") for r in ledger.backlogs[f].withColumn("feed", F.lit(f)).select("feed", *ref.COLS).collect())
    assert Counter(tuple(r) for r in store.open_on(dt.date(2026, 3, 1)).collect()) == want


def test_a_later_session_goes_on_with_a_balanced_ledger(spark, small_tables):
    root = work_folder(spark, f"test-goes-on-{uuid.uuid4().hex}")
    first, second, third = (dt.date(2026, 3, d) for d in (2, 3, 4))
    whole = jobs.ledger_rollforward(spark, small_tables, first, third, f"{root}/whole").collect()
    jobs.ledger_rollforward(spark, small_tables, first, second, f"{root}/parts")
    last = jobs.ledger_rollforward(spark, small_tables, third, third, f"{root}/parts").collect()
    assert Counter(map(tuple, last)) == Counter(tuple(r) for r in whole if r["run_date"] == third)
