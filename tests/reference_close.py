"""A row-by-row reference of the rule cascade and the daily close, in plain Python.

Slow and obvious on purpose: rules run strictly one after another over
lists of row dicts.  Used to check the Spark plans on small inputs.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from ledgerloom.schemas import ALTERNATE_CARD_COLUMNS

COLS = ["id", "card", "txn_date", "amount", "reissued_card", "parent_card"]


def _key(row, rule, feed):
    col = rule.key_for(feed)
    value = row.get(col)
    if value is None or (col in ALTERNATE_CARD_COLUMNS and value == ""):
        return None
    if row["amount"] is None or (rule.same_date and row["txn_date"] is None):
        return None
    return (value, row["amount"], row["txn_date"] if rule.same_date else None)


def cascade(rows_by_feed, rules, date_feed="B"):
    """Label rows in place with the rule that paired them; return (rule, date, left id, right id) pairs."""
    pairs = []
    for rule in rules:
        if not rule.enabled:
            continue
        lf, rf = rule.left_feed, rule.right_feed
        right = defaultdict(list)
        for row in rows_by_feed[rf]:
            if row["rule"] is None:
                k = _key(row, rule, rf)
                if k is not None:
                    right[k].append(row)
        matched = []
        for row in rows_by_feed[lf]:
            if row["rule"] is None:
                k = _key(row, rule, lf)
                if k is not None and right.get(k):
                    for other in right[k]:
                        day = other["txn_date"] if date_feed == rf else row["txn_date"]
                        pairs.append((rule.name, day, row["id"], other["id"]))
                        matched.append(other)
                    matched.append(row)
        for row in matched:
            row["rule"] = rule.name
    return pairs


def close_day(run_date: dt.date, feeds, opening, rules):
    """feeds: {'A','B','M'} -> list of row dicts (all dates); opening: {'A','B'} -> rows."""
    ab = sorted((r for r in rules if r.feeds == frozenset("AB")), key=lambda r: r.order)
    bm = [r for r in rules if r.feeds == frozenset("BM")]
    def fresh(rows):
        return [dict(r, rule=None) for r in rows]

    la = fresh(r for r in feeds["A"] if r["txn_date"] == run_date)
    lb = fresh(r for r in feeds["B"] if r["txn_date"] == run_date)
    lm = fresh(r for r in feeds["M"] if r["txn_date"] == run_date and r["card"] not in (None, ""))
    oa, ob = fresh(opening["A"]), fresh(opening["B"])
    rejected = [("A", r) for r in la + oa if r["card"] is None] + [("B", r) for r in lb + ob if r["card"] is None]
    la = [r for r in la if r["card"] is not None]
    lb = [r for r in lb if r["card"] is not None]
    pairs = cascade({"A": la, "B": lb}, ab[:1])
    open_a = [r for r in oa if r["card"] is not None] + [r for r in la if r["rule"] is None]
    open_b = [r for r in ob if r["card"] is not None] + [r for r in lb if r["rule"] is None]
    pairs += cascade({"A": open_a, "B": open_b}, ab[1:])
    still_b = [r for r in open_b if r["rule"] is None]
    expired = [r for r in still_b if r["txn_date"] != run_date]
    day_b = [r for r in still_b if r["txn_date"] == run_date]
    bm_pairs = cascade({"B": day_b, "M": lm}, bm)
    closing = {"A": [r for r in open_a if r["rule"] is None], "B": [r for r in day_b if r["rule"] is None],
               "M": [r for r in lm if r["rule"] is None]}
    return {"ab": pairs, "bm": bm_pairs, "open": closing, "rejected": rejected, "expired": expired}
