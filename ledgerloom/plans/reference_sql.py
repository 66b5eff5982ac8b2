"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes, over the source tables registered as views under
their own names, exactly what the job of the same name returns.  The tests
run both and compare.  Closes over many dates have no entry here: they are
checked against a row-by-row reference implementation instead.
"""

from __future__ import annotations

# Conformed layouts of the three feeds, per the column map.
CONFORMED_FEEDS = """
WITH a AS (
  SELECT idconsecutivo AS id, nrocuenta AS card, fechacomprobanteok AS txn_date, valorok AS amount,
         tarjeta_2 AS reissued_card, tarjamparadora AS parent_card FROM feed_a
), b AS (
  SELECT idconsecutivo AS id, tnum_tarje AS card, fec_proc_ok AS txn_date, valor AS amount,
         tarjeta_2 AS reissued_card, tarjamparadora AS parent_card FROM feed_b
), m AS (
  SELECT idconsecutivo AS id, numtarjeta_mov AS card, fechacomprobanteok AS txn_date, valorok AS amount FROM feed_m
), a10 AS (SELECT * FROM a WHERE txn_date = DATE '2026-03-10'
), b10 AS (SELECT * FROM b WHERE txn_date = DATE '2026-03-10')
"""

A_COLS = "a.id AS a_id, a.card AS a_card, a.txn_date AS a_txn_date, a.amount AS a_amount, " \
         "a.reissued_card AS a_reissued_card, a.parent_card AS a_parent_card"
B_COLS = "b.id AS b_id, b.card AS b_card, b.txn_date AS b_txn_date, b.amount AS b_amount, " \
         "b.reissued_card AS b_reissued_card, b.parent_card AS b_parent_card"
DAY_KEYS = "a.card = b.card AND a.txn_date = b.txn_date AND a.amount = b.amount"


def _day_join(kind: str) -> str:
    return CONFORMED_FEEDS + f"SELECT {A_COLS}, {B_COLS} FROM a10 a {kind} JOIN b10 b ON {DAY_KEYS}"


def _single_rule(a_key: str, b_key: str, same_date: bool) -> str:
    """Pairs of one rule over all conformed rows (alternate cards never match when blank)."""
    usable = []
    for side, key in (("a", a_key), ("b", b_key)):
        if key != "card":
            usable.append(f"{side}.{key} <> ''")
    cond = [f"a.{a_key} = b.{b_key}", "a.amount = b.amount", *usable]
    if same_date:
        cond.append("a.txn_date = b.txn_date")
    return CONFORMED_FEEDS + f"SELECT b.txn_date, a.id AS a_id, b.id AS b_id FROM a JOIN b ON {' AND '.join(cond)}"


CONFORM_FEED_A = CONFORMED_FEEDS + "SELECT * FROM a10"
CONFORM_FEED_B = CONFORMED_FEEDS + "SELECT * FROM b10"
CONFORM_FEED_M = CONFORMED_FEEDS + (
    "SELECT * FROM m WHERE txn_date = DATE '2026-03-10' AND card IS NOT NULL AND card <> ''")
CONFORM_COLUMNS = CONFORMED_FEEDS + "SELECT * FROM b"
SCAN_TABLE = "SELECT * FROM feed_b"
SCAN_RELATION = "SELECT * FROM (SELECT * FROM feed_a WHERE valorok > 1000.00) AS big_amounts"
STAGE_VIEW = CONFORM_COLUMNS
FILTER_CHAIN = CONFORMED_FEEDS + (
    "SELECT * FROM a WHERE amount > 100.00 AND card <> '' "
    "AND txn_date BETWEEN DATE '2026-03-05' AND DATE '2026-03-11'")
FILTER_RUN_DATE = CONFORMED_FEEDS + "SELECT * FROM a WHERE txn_date = DATE '2026-03-15'"
SPLIT_BLANK_KEY = CONFORMED_FEEDS + (
    "SELECT CASE WHEN parent_card IS NULL OR parent_card = '' THEN 'blank' ELSE 'usable' END AS part, * FROM b")
PREFIX_COLUMNS = CONFORMED_FEEDS + (
    "SELECT id AS m_id, card AS m_card, txn_date AS m_txn_date, amount AS m_amount FROM m")
UNION_MAPPED = CONFORMED_FEEDS + (
    "SELECT 'A' AS feed, * FROM a UNION ALL SELECT 'B', * FROM b "
    "UNION ALL SELECT 'M', id, card, txn_date, amount, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM m")
TAG_STAGE = CONFORMED_FEEDS + "SELECT *, 'TFV_INICIAL' AS stage FROM b10"
ROW_COUNT = CONFORMED_FEEDS + "SELECT count(*) AS rows FROM a10"
FILTER_FUNNEL = CONFORMED_FEEDS + """
, s AS (
  SELECT count(*) AS n0,
         count(*) FILTER (WHERE txn_date = DATE '2026-03-10') AS n1,
         count(*) FILTER (WHERE txn_date = DATE '2026-03-10' AND card IS NOT NULL) AS n2,
         count(*) FILTER (WHERE txn_date = DATE '2026-03-10' AND card IS NOT NULL AND card <> '') AS n3,
         count(*) FILTER (WHERE txn_date = DATE '2026-03-10' AND card IS NOT NULL AND card <> ''
                          AND amount IS NOT NULL) AS n4
  FROM b)
SELECT 1 AS step, n0 AS rows_in, n1 AS rows_out FROM s UNION ALL SELECT 2, n1, n2 FROM s
UNION ALL SELECT 3, n2, n3 FROM s UNION ALL SELECT 4, n3, n4 FROM s
"""
TABLE_CENSUS = """
SELECT 'feed_a' AS table_name, count(*) AS rows FROM feed_a UNION ALL SELECT 'feed_b', count(*) FROM feed_b
UNION ALL SELECT 'feed_m', count(*) FROM feed_m UNION ALL SELECT 'backlog_a', count(*) FROM backlog_a
UNION ALL SELECT 'backlog_b', count(*) FROM backlog_b
"""

JOIN_FULL_OUTER = _day_join("FULL OUTER")
JOIN_INNER = _day_join("INNER")
JOIN_LEFT = _day_join("LEFT OUTER")
JOIN_RIGHT = _day_join("RIGHT OUTER")
RECON_MATCHED = JOIN_INNER
RECON_LEFT_ONLY = CONFORMED_FEEDS + (
    f"SELECT * FROM a10 a WHERE NOT EXISTS (SELECT 1 FROM b10 b WHERE {DAY_KEYS})")
RECON_RIGHT_ONLY = CONFORMED_FEEDS + (
    f"SELECT * FROM b10 b WHERE NOT EXISTS (SELECT 1 FROM a10 a WHERE {DAY_KEYS})")
MATCH_PAIRS = CONFORMED_FEEDS + f"SELECT b.txn_date, a.id AS a_id, b.id AS b_id FROM a10 a JOIN b10 b ON {DAY_KEYS}"
UNPREFIX_SIDE = CONFORMED_FEEDS + f"""
SELECT a.id, a.card, a.txn_date, a.amount, a.reissued_card, a.parent_card
FROM a10 a LEFT JOIN b10 b ON {DAY_KEYS} WHERE a.card IS NOT NULL
"""

PASS_EXACT = CONFORMED_FEEDS + (
    "SELECT b.txn_date, a.id AS a_id, b.id AS b_id FROM a10 a JOIN b10 b "
    "ON a.card = b.card AND a.amount = b.amount")
PASS_B_REISSUED = _single_rule("card", "reissued_card", True)
PASS_B_PARENT = _single_rule("card", "parent_card", True)
PASS_A_PARENT = _single_rule("parent_card", "card", True)
PASS_UNDATED = _single_rule("card", "card", False)
PASS_UNDATED_B_REISSUED = _single_rule("card", "reissued_card", False)
PASS_UNDATED_B_PARENT = _single_rule("card", "parent_card", False)
PASS_UNDATED_A_PARENT = _single_rule("parent_card", "card", False)
PASS_MOVEMENTS = CONFORMED_FEEDS + """
SELECT b.txn_date, b.id AS b_id, m.id AS m_id
FROM b10 b JOIN m ON b.card = m.card AND b.amount = m.amount AND m.txn_date = DATE '2026-03-10'
WHERE m.card <> ''
"""
RECON_ALT_KEY = PASS_B_REISSUED
RESTORE_PARKED = CONFORMED_FEEDS + """
SELECT * FROM b WHERE reissued_card IS NULL OR reissued_card = ''
UNION ALL
SELECT * FROM b WHERE reissued_card <> '' AND card IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM a WHERE a.card = b.reissued_card AND a.txn_date = b.txn_date AND a.amount = b.amount)
"""

CREATE_EMPTY_LIKE = CONFORMED_FEEDS + "SELECT * FROM a WHERE false"
WRITE_REPLACE = CONFORMED_FEEDS + "SELECT * FROM a WHERE txn_date = DATE '2026-03-06'"
WRITE_REPLACE_STAGED = "SELECT * FROM backlog_a WHERE txn_date >= DATE '2026-02-15'"
WRITE_APPEND = CONFORMED_FEEDS + """
SELECT * FROM m WHERE txn_date = DATE '2026-03-05' UNION ALL
SELECT * FROM m WHERE txn_date = DATE '2026-03-05' UNION ALL
SELECT * FROM m WHERE txn_date = DATE '2026-03-06'
"""
WRITE_APPEND_TRACED = CONFORMED_FEEDS + """
SELECT *, 'S1' AS stage FROM b WHERE txn_date = DATE '2026-03-05' UNION ALL
SELECT *, 'S2' AS stage FROM b WHERE txn_date = DATE '2026-03-06'
"""
ROUTE_OUTPUTS = CONFORMED_FEEDS + """
SELECT 'no_reissue' AS output, * FROM b WHERE reissued_card IS NULL OR reissued_card = '' UNION ALL
SELECT 'big', * FROM b WHERE amount >= 1000.00 UNION ALL
SELECT 'hot_card', * FROM b WHERE card = '9700123400005678'
"""

FEED_QUALITY_REPORT = CONFORMED_FEEDS + """
, u AS (SELECT 'A' AS feed, * FROM a UNION ALL SELECT 'B', * FROM b
        UNION ALL SELECT 'M', id, card, txn_date, amount, NULL, NULL FROM m)
SELECT feed, txn_date, count(*) AS rows,
       count(*) FILTER (WHERE card IS NULL) AS null_card,
       count(*) FILTER (WHERE card = '') AS blank_card,
       count(*) FILTER (WHERE card <> trim(card)) AS padded_card,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount,
       count(*) - count(DISTINCT (id, card, txn_date, amount, reissued_card, parent_card)) AS repeated
FROM u GROUP BY feed, txn_date
"""
DUPLICATE_DELIVERY_REPORT = """
WITH raw AS (
  SELECT 'A' AS feed, idconsecutivo AS id, (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_a d
         WHERE d.idconsecutivo = f.idconsecutivo)) AS variants FROM feed_a f
  UNION ALL
  SELECT 'B', idconsecutivo, (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_b d
         WHERE d.idconsecutivo = f.idconsecutivo)) FROM feed_b f
  UNION ALL
  SELECT 'M', idconsecutivo, (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_m d
         WHERE d.idconsecutivo = f.idconsecutivo)) FROM feed_m f
)
SELECT feed, id, count(*) AS copies, min(variants) = 1 AS identical
FROM raw GROUP BY feed, id HAVING count(*) > 1
"""
LATE_ARRIVAL_REPORT = """
SELECT 'A' AS feed, CAST(CAST(fecha_carga AS DATE) - fechacomprobanteok AS INTEGER) AS lag_days, count(*) AS rows
FROM feed_a WHERE fechacomprobanteok IS NOT NULL AND fecha_carga IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'B', CAST(CAST(fecha_carga AS DATE) - fec_proc_ok AS INTEGER), count(*)
FROM feed_b WHERE fec_proc_ok IS NOT NULL AND fecha_carga IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'M', CAST(CAST(fecha_carga AS DATE) - fechacomprobanteok AS INTEGER), count(*)
FROM feed_m WHERE fechacomprobanteok IS NOT NULL AND fecha_carga IS NOT NULL GROUP BY 1, 2
"""
CONTROL_TOTALS_BY_DATE = CONFORMED_FEEDS + """
, days AS (SELECT CAST(d AS DATE) AS txn_date
           FROM generate_series(DATE '2026-03-02', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
ta AS (SELECT txn_date, count(*) n, sum(amount) s FROM a GROUP BY 1),
tb AS (SELECT txn_date, count(*) n, sum(amount) s FROM b GROUP BY 1),
tm AS (SELECT txn_date, count(*) n, sum(amount) s FROM m GROUP BY 1)
SELECT days.txn_date,
       coalesce(ta.n, 0) AS a_rows, coalesce(tb.n, 0) AS b_rows, coalesce(tm.n, 0) AS m_rows,
       CAST(coalesce(ta.s, 0) AS DECIMAL(28,2)) AS a_amount,
       CAST(coalesce(tb.s, 0) AS DECIMAL(28,2)) AS b_amount,
       CAST(coalesce(tm.s, 0) AS DECIMAL(28,2)) AS m_amount,
       CAST(coalesce(ta.s, 0) - coalesce(tb.s, 0) AS DECIMAL(28,2)) AS diff_ab
FROM days LEFT JOIN ta USING (txn_date) LEFT JOIN tb USING (txn_date) LEFT JOIN tm USING (txn_date)
"""
HOT_KEY_FANOUT = CONFORMED_FEEDS + """
, ka AS (SELECT card, txn_date, amount, count(*) AS a_rows FROM a
         WHERE card IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2, 3),
kb AS (SELECT card, txn_date, amount, count(*) AS b_rows FROM b
       WHERE card IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2, 3)
SELECT card, txn_date, amount, a_rows, b_rows, a_rows * b_rows AS pairs
FROM ka JOIN kb USING (card, txn_date, amount)
ORDER BY pairs DESC, card, txn_date, amount LIMIT 100
"""

QUERIES = {
    "conform_feed_a": CONFORM_FEED_A,
    "conform_feed_b": CONFORM_FEED_B,
    "conform_feed_m": CONFORM_FEED_M,
    "conform_columns": CONFORM_COLUMNS,
    "scan_table": SCAN_TABLE,
    "scan_relation": SCAN_RELATION,
    "stage_view": STAGE_VIEW,
    "filter_chain": FILTER_CHAIN,
    "filter_run_date": FILTER_RUN_DATE,
    "split_blank_key": SPLIT_BLANK_KEY,
    "prefix_columns": PREFIX_COLUMNS,
    "union_mapped": UNION_MAPPED,
    "tag_stage": TAG_STAGE,
    "row_count": ROW_COUNT,
    "filter_funnel": FILTER_FUNNEL,
    "table_census": TABLE_CENSUS,
    "join_full_outer": JOIN_FULL_OUTER,
    "join_inner": JOIN_INNER,
    "join_left": JOIN_LEFT,
    "join_right": JOIN_RIGHT,
    "recon_matched": RECON_MATCHED,
    "recon_left_only": RECON_LEFT_ONLY,
    "recon_right_only": RECON_RIGHT_ONLY,
    "match_pairs": MATCH_PAIRS,
    "unprefix_side": UNPREFIX_SIDE,
    "pass_exact": PASS_EXACT,
    "pass_b_reissued": PASS_B_REISSUED,
    "pass_b_parent": PASS_B_PARENT,
    "pass_a_parent": PASS_A_PARENT,
    "pass_undated": PASS_UNDATED,
    "pass_undated_b_reissued": PASS_UNDATED_B_REISSUED,
    "pass_undated_b_parent": PASS_UNDATED_B_PARENT,
    "pass_undated_a_parent": PASS_UNDATED_A_PARENT,
    "pass_movements": PASS_MOVEMENTS,
    "recon_alt_key": RECON_ALT_KEY,
    "restore_parked": RESTORE_PARKED,
    "create_empty_like": CREATE_EMPTY_LIKE,
    "write_replace": WRITE_REPLACE,
    "write_replace_staged": WRITE_REPLACE_STAGED,
    "write_append": WRITE_APPEND,
    "write_append_traced": WRITE_APPEND_TRACED,
    "route_outputs": ROUTE_OUTPUTS,
    "feed_quality_report": FEED_QUALITY_REPORT,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "control_totals_by_date": CONTROL_TOTALS_BY_DATE,
    "hot_key_fanout": HOT_KEY_FANOUT,
}
