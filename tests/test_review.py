"""Reviews of settled groups, open movements, rule candidates and proposals against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import golden as g
from ledgerloom.plans import jobs, reports, review
from ledgerloom.plans.close import ROW_SCHEMA

DAY = dt.date(2026, 3, 10)
ITEM = "id long, card string, txn_date date, amount decimal(18,2), reissued_card string, parent_card string"


def stored(spark, rows):
    """Stored row copies from (feed, id, card, txn_date, amount, reissued_card, status, rule)."""
    return spark.createDataFrame([(f, i, card, day, Decimal(amount), other, None, DAY, None if status == "open" else DAY, status, rule, DAY)
                                  for f, i, card, day, amount, other, status, rule in rows], ROW_SCHEMA)


def test_groups_with_more_ids_on_one_side(spark):
    dated, reissued, undated = (g.DEFAULT_RULES[n] for n in (0, 1, 4))
    before = DAY - dt.timedelta(days=1)
    rows = stored(spark, [
        ("A", 1, "c", DAY, 5, None, "matched", dated.name), ("A", 2, "c", DAY, 5, None, "matched", dated.name),
        ("B", 3, "c", DAY, 5, None, "matched", dated.name), ("B", 3, "c", DAY, 5, None, "matched", dated.name),
        ("A", 4, "d", DAY, 7, None, "matched", dated.name), ("B", 5, "d", DAY, 7, None, "matched", dated.name),
        ("A", 6, "", before, 2, None, "matched", undated.name), ("B", 7, "", DAY, 2, None, "matched", undated.name),
        ("B", 8, "", before, 2, None, "matched", undated.name),
        ("A", 9, "old", DAY, 1, None, "matched", reissued.name), ("B", 10, "new", DAY, 1, "old", "matched", reissued.name),
        ("B", 11, "newer", DAY, 1, "old", "matched", reissued.name), ("A", 12, "c", DAY, 5, None, "open", None)])
    assert sorted(map(tuple, review.group_surplus(rows, g.DEFAULT_RULES).collect()), key=str) == sorted([
        (DAY, dated.name, "c", DAY, Decimal(5), 2, 1, Decimal(5)),
        (DAY, undated.name, "", None, Decimal(2), 1, 2, Decimal(-2)),
        (DAY, reissued.name, "old", DAY, Decimal(1), 1, 2, Decimal(-1))], key=str)


def test_open_movements_name_what_took_their_rows(spark):
    first, later = g.DEFAULT_RULES[0].name, g.DEFAULT_RULES[4].name
    rows = stored(spark, [
        ("M", 1, "c", DAY, 5, None, "open", None), ("M", 1, "c", DAY, 5, None, "open", None), ("M", 2, "d", DAY, 5, None, "open", None),
        ("M", 3, "e", DAY, 5, None, "open", None), ("M", 4, "c", DAY, 6, None, "matched", g.DEFAULT_RULES[-1].name),
        ("B", 5, "c", DAY, 5, None, "matched", later), ("B", 6, "c", DAY, 5, None, "matched", first),
        ("B", 7, "c", DAY - dt.timedelta(days=1), 5, None, "matched", first)])
    feed = spark.createDataFrame([(i, card, DAY + dt.timedelta(days=n) if n is not None else None, Decimal(5), None, None) for i, card, n in
                                  [(5, "c", 0), (6, "c", 0), (7, "c", -1), (8, "d", 4), (9, "d", -3), (10, "d", None), (11, "e", None)]], ITEM)
    found = review.movement_causes(rows, feed, g.DEFAULT_RULES).collect()
    assert Counter(map(tuple, found)) == Counter({(DAY, 1, 2, first, 0): 2, (DAY, 2, 0, None, 3): 1, (DAY, 3, 0, None, None): 1})


def test_rule_candidates_count_what_a_join_would_pair(spark):
    draw = random.Random(5)

    def items(n):
        return [(i, draw.choice(["", "p", "q", "r"]), draw.choice([DAY, DAY + dt.timedelta(days=1), None]), draw.choice([Decimal(1), Decimal(2), None]),
                 draw.choice([None, "", "p", "q"]), draw.choice([None, "", "r", "p"])) for i in range(n)]

    a, b = items(25), items(30)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in review.try_rules(
        spark.createDataFrame(a, ITEM), spark.createDataFrame(b, ITEM), g.DEFAULT_RULES).collect()}
    places = {"card": 1, "reissued_card": 4, "parent_card": 5}
    used = {(r.left_key, r.right_key, r.same_date) for r in g.DEFAULT_RULES if r.right_feed == "B"}
    assert len(found) == 18
    for key in itertools.product(places, places, (True, False)):
        x, y, dated = places[key[0]], places[key[1]], key[2]
        pairs = [(m, n) for m, n in itertools.product(range(len(a)), range(len(b)))
                 if a[m][x] is not None and a[m][x] == b[n][y] and (a[m][x] != "" or x == y == 1)
                 and a[m][3] is not None and a[m][3] == b[n][3] and (not dated or a[m][2] is not None and a[m][2] == b[n][2])]
        lefts, rights = {m for m, _ in pairs}, {n for _, n in pairs}
        assert found[key] == (key in used, len(pairs), len(lefts), len(rights), sum((a[m][3] for m in lefts), Decimal(0)))


def test_proposals_are_those_of_going_through_the_near_misses_in_order(spark):
    draw = random.Random(7)
    near = list({(draw.randrange(12), draw.randrange(100, 112), draw.randint(-3, 3), Decimal(draw.randint(-2, 2)) / 2, draw.random() < 0.5)
                 for _ in range(90)})
    schema = "a_id long, b_id long, day_diff int, amount_diff decimal(18,2), same_card boolean"
    taken, want = set(), []
    for row in sorted(near, key=lambda r: (abs(r[3]), abs(r[2]), not r[4], r[0], r[1], r[3], r[2])):
        if not taken & {row[0], row[1]}:
            taken |= {row[0], row[1]}
            want.append(row)
    assert sorted(map(tuple, review.one_to_one(spark.createDataFrame(near, schema)).collect())) == sorted(want)
    assert review.one_to_one(spark.createDataFrame([], schema)).count() == 0


def _items(draw, ids, n):
    """Rows of which many are equal but for their ids; some ids have several rows."""
    return [(draw.choice(ids), draw.choice(["7", " 7", "8"]), dt.date(2026, 3, draw.randint(1, 5)), Decimal(draw.randint(10, 14)) / 4)
            for _ in range(n)]


def test_proposals_for_equal_items(spark):
    schema = "id long, card string, txn_date date, amount decimal(18,2)"
    for seed in (1, 2):
        draw = random.Random(seed)
        a, b = _items(draw, range(60), 70), _items(draw, range(100, 150), 60)
        near = {(x[0], y[0], (y[2] - x[2]).days, y[3] - x[3], x[1] == y[1]) for x, y in itertools.product(a, b)
                if x[1].strip() == y[1].strip() and abs((y[2] - x[2]).days) <= 3 and abs(y[3] - x[3]) <= 1}
        frames = [spark.createDataFrame(rows, schema) for rows in (a, b)]
        taken, want = set(), []
        for row in sorted(near, key=lambda r: (abs(r[3]), abs(r[2]), not r[4], r[0], r[1], r[3], r[2])):
            if not taken & {row[0], row[1]}:
                taken |= {row[0], row[1]}
                want.append(row)
        (a_items, a_rows), (b_items, b_rows) = map(reports.alike, frames)
        found = review.one_to_one(reports.near_misses(a_rows, b_rows), a_items, b_items)
        assert sorted(map(tuple, found.collect())) == sorted(want)


def test_equal_items_are_proposed_in_one_round(spark, monkeypatch):
    rounds, settle = [], review._next_proposals
    monkeypatch.setattr(review, "_next_proposals", lambda *args: rounds.append(1) or settle(*args))
    near = [(x, y, 1, Decimal(1), True) for x in range(20) for y in range(100, 130)]
    found = review.one_to_one(spark.createDataFrame(near, "a_id long, b_id long, day_diff int, amount_diff decimal(18,2), same_card boolean"))
    assert sorted((r["a_id"], r["b_id"]) for r in found.collect()) == [(x, x + 100) for x in range(20)]
    assert len(rounds) == 1


def test_reviews_of_a_month_agree_with_its_pairs(spark, small_tables):
    sides = defaultdict(lambda: (set(), set()))
    rules = {r.name: r for r in review.load_rules(spark, small_tables)}
    for r in jobs.span_store(spark, small_tables).pairs().collect():
        # One link is enough to tell a group by, as all of its copies are paired with one another.
        sides[r["run_date"], r["rule"], r["left_id"]][1].add(r["right_id"])
        sides[r["run_date"], r["rule"], -r["right_id"]][0].add(r["left_id"])
    uneven = {(day, rule, min(left), min(sides[day, rule, min(left)][1])) for (day, rule, key), (left, _) in sides.items()
              if key < 0 and len(left) != len(sides[day, rule, min(left)][1])}
    found = review.hidden_surplus(spark, small_tables).collect()
    assert Counter(r["rule"] for r in found) == Counter(rule for _, rule, _, _ in uneven)
    assert all((r["txn_date"] is not None) == rules[r["rule"]].same_date for r in found)
    open_m = {r["run_date"]: r["value"] for r in jobs.close_date_range(spark, small_tables).where("measure = 'open_m'").collect()}
    causes = review.open_movement_causes(spark, small_tables).collect()
    assert Counter(r["run_date"] for r in causes) == +Counter(open_m)
    assert all(r["nearest_days"] == 0 for r in causes if r["settled_rows"])
