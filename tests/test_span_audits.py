"""Audits of a month of closes against plain Python over the same rows, and their balances."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

import golden as g
from ledgerloom.operators.matching import first_pass
from ledgerloom.plans import jobs, reports


def test_ledger_balances_and_agrees_with_the_status_trail(spark, small_tables):
    moves = {(r["run_date"], r["feed"], r["movement"]): (r["rows"], r["amount"])
             for r in jobs.ledger_rollforward(spark, small_tables).collect()}
    trail = Counter((r["run_date"], r["feed"], r["status"]) for r in jobs.close_status_span(spark, small_tables).collect())
    assert len(moves) == 31 * 3 * 6
    for day, feed in {(d, f) for d, f, _ in moves}:
        at = {m: moves[day, feed, m] for m in ("opening", "loaded", "matched", "rejected", "expired", "closing")}
        for i in (0, 1):
            assert at["closing"][i] == (at["opening"][i] + at["loaded"][i] - at["matched"][i] - at["rejected"][i]
                                        - at["expired"][i])
        for status, move in (("open", "closing"), ("matched", "matched"), ("expired", "expired"), ("rejected", "rejected")):
            assert trail[day, feed, status] == at[move][0]


def test_first_close_of_the_status_trail_is_the_daily_close(spark, small_tables):
    columns = ["feed", "id", "txn_date", "status", "rule"]
    trail = jobs.close_status_span(spark, small_tables).where(F.col("run_date") == dt.date(2026, 3, 2)).select(*columns)
    assert Counter(map(tuple, trail.collect())) == Counter(map(tuple, jobs.daily_close_job(spark, small_tables).collect()))


def test_paired_amounts_and_ages_count_the_same_pairs(spark, small_tables):
    amounts, pairs = Counter(), Counter()
    for r in jobs.paired_amount_by_rule(spark, small_tables).collect():
        amounts[r["rule"]] += r["pairs"]
        assert r["pair_amount"] >= max(r["left_amount"], r["right_amount"])
    for r in jobs.open_item_age_at_match(spark, small_tables).collect():
        pairs[r["rule"]] += r["pairs"]
        if r["rule"] == "TFV_INICIAL":
            assert (r["left_days"], r["right_days"]) == (0, 0)
    assert +amounts == pairs


def test_late_rows_appear_once_and_explain_the_restatement(spark, small_tables):
    late = jobs.late_row_outcomes(spark, small_tables).collect()
    want = Counter()
    for table, feed, date in (("feed_a", "A", "fechacomprobanteok"), ("feed_b", "B", "fec_proc_ok"),
                              ("feed_m", "M", "fechacomprobanteok")):
        for r in spark.read.parquet(f"{small_tables}/{table}.parquet").select("idconsecutivo", date, "fecha_carga").collect():
            day, loaded = r[1], r[2]
            if day and loaded and dt.date(2026, 3, 2) <= day <= dt.date(2026, 4, 1) and (loaded.date() - day).days > 1:
                want[feed, r[0], day, loaded.date()] += 1
    assert Counter((r["feed"], r["id"], r["txn_date"], r["load_date"]) for r in late) == want
    assert not [r for r in late if r["feed"] == "B" and r["status"] == "open"]
    changed = jobs.restate_late_closes(spark, small_tables).collect()
    restated = Counter((r["run_date"], r["rule"], r["txn_date"], r["a_id"], r["b_id"])
                       for r in jobs.match_trace(spark, small_tables).collect())
    assert changed
    for r in changed:
        if r["rule"] != "TFV_CDAV_MOV":
            assert restated[r["run_date"], r["rule"], r["txn_date"], r["left_id"], r["right_id"]] == r["pairs_restated"]


def test_near_misses_differ_slightly(spark):
    # Made-up open items for the test.
    schema = "id long, card string, txn_date date, amount decimal(18,2)"
    day = dt.date(2026, 3, 10)
    a = spark.createDataFrame([(1, "c ", day, Decimal("10.50")), (2, " ", day, Decimal("1.00")), (3, None, day, None)], schema)
    b = spark.createDataFrame([(10, "c", dt.date(2026, 3, 13), Decimal("11.50")), (11, "c", dt.date(2026, 3, 14), Decimal("10.50")),
                               (12, "c ", dt.date(2026, 3, 7), Decimal("9.50")), (13, "c", day, Decimal("11.51")),
                               (14, "", day, Decimal("1.00")), (10, "c", dt.date(2026, 3, 13), Decimal("11.50"))], schema)
    assert sorted(map(tuple, reports.near_misses(a, b).collect())) == [
        (1, 10, 3, Decimal("1.00"), False), (1, 12, -3, Decimal("-1.00"), True)]


def test_near_misses_of_equal_items_are_found_once(spark):
    # Made-up open items for the test; id 1 was delivered twice, with two dates.
    schema = "id long, card string, txn_date date, amount decimal(18,2)"
    a = [(n, "c", dt.date(2026, 3, 10), Decimal("10.50")) for n in range(1, 31)] + [(1, " c", dt.date(2026, 3, 9), Decimal("10.50"))]
    b = [(n, "c", dt.date(2026, 3, 12), Decimal("10.00")) for n in range(100, 140)]
    frames = [spark.createDataFrame(rows, schema) for rows in (a, b)]
    want = {(x[0], y[0], (y[2] - x[2]).days, Decimal("-0.50"), x[1] == y[1]) for x in a for y in b}
    assert sorted(map(tuple, reports.near_misses_of_all(*frames).collect())) == sorted(want)
    # Two groups of equal items in A and one in B; id 1 has two rows.
    assert reports.near_misses(*[reports.alike(rows)[1] for rows in frames]).count() == 3


def test_first_pass_rejects_rows_without_a_card(spark):
    # Made-up rows for the test.
    schema = "id long, card string, txn_date date, amount decimal(18,2)"
    a = spark.createDataFrame([(1, "c", g.D1, Decimal(5)), (2, None, g.D1, Decimal(5)), (3, "d", g.D1, Decimal(5))], schema)
    b = spark.createDataFrame([(7, "c", g.D1, Decimal(5)), (8, None, g.D1, Decimal(5)), (9, "e", g.D1, None)], schema)
    done = first_pass(a, b, g.DEFAULT_RULES[0])
    assert [tuple(r) for r in done.pairs.collect()] == [(g.D1, 1, 7)]
    assert sorted((r["feed"], r["id"]) for r in done.rejected.collect()) == [("A", 2), ("B", 8)]
    assert [r["id"] for r in done.open_left.collect()] == [3] and [r["id"] for r in done.open_right.collect()] == [9]
