"""Closing only what late rows can reach gives the same ledger as closing everything again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import late
from ledgerloom.plans.close import CloseStore, Ledger, close_span, date_span
from ledgerloom.session import work_folder


def _differences(left, right):
    return left.exceptAll(right).count() + right.exceptAll(left).count()


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_partial_restatement_equals_a_full_one(spark, request, tables):
    ledger = Ledger.open(spark, request.getfixturevalue(tables))
    days = date_span("2026-03-02", "2026-03-09")
    part, whole = (CloseStore(spark, work_folder(spark, "restatement")) for _ in range(2))
    late.restate(ledger, days, part)
    close_span(ledger, days[0], days[-1], whole)
    assert _differences(part.rows(), whole.rows()) == 0
    assert _differences(part.pairs(), whole.pairs()) == 0


def test_items_without_a_link_to_late_rows_are_left_alone(spark, small_tables):
    ledger = Ledger.open(spark, small_tables)
    days = date_span("2026-03-02", "2026-03-09")
    store = CloseStore(spark, work_folder(spark, "restatement"))
    close_span(ledger, days[0], days[-1], store)
    reached = late.close_reached_again(ledger, days, store)
    items = store.rows().select(F.struct("feed", "id").alias("item")).distinct()
    late_items = late.arrived_rows(ledger, days).where("load_date IS NOT NULL").select("feed", "id").distinct()
    assert late_items.count() <= reached.count() < items.count() / 2
