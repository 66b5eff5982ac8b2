"""Hand-built two-day ledger: every rule fires once, plus the edge cases.

All cards, ids and amounts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.operators.matching import Rule
from ledgerloom.schemas import CONFORMED_SCHEMA, MOVEMENT_SCHEMA

# The nine rules of the default configuration, in order.
DEFAULT_RULES = [
    Rule("TFV_INICIAL", "A", "card", "B", "card", True, True, 1),
    Rule("TFV_TARJETA_REEXPEDIDA_CE", "A", "card", "B", "reissued_card", True, True, 2),
    Rule("TFV_TARJETA_AMPARADA", "A", "card", "B", "parent_card", True, True, 3),
    Rule("TFV_TARJETA_AMPARADA_EC", "A", "parent_card", "B", "card", True, True, 4),
    Rule("TV_INICIAL", "A", "card", "B", "card", False, True, 5),
    Rule("TV_TARJETA_REEXPEDIDA", "A", "card", "B", "reissued_card", False, True, 6),
    Rule("TV_TARJETA_AMPARADA", "A", "card", "B", "parent_card", False, True, 7),
    Rule("TV_TARJETA_AMPARADA_EC", "A", "parent_card", "B", "card", False, True, 8),
    Rule("TFV_CDAV_MOV", "B", "card", "M", "card", True, True, 9),
]

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
N = None


def _row(id_, card, day, amount, reissued=N, parent=N):
    return (id_, card, day, None if amount is None else Decimal(amount), reissued, parent)


FEED_A = [
    _row(1, "c01", D1, "10.00"), _row(2, "c02", D1, "20.00"), _row(3, "c03", D1, "30.00"),
    _row(4, "x04", D1, "40.00", N, "c04"), _row(5, "c05", D1, "50.00", N, ""),
    _row(6, "c06", D1, "60.00"), _row(7, "c07", D1, "70.00"), _row(8, "x08", D1, "80.00", N, "c08"),
    _row(9, "c09", D1, "90.00"), _row(10, "c09", D1, "90.00"), _row(11, N, D1, "11.00", N, "c11"),
    _row(12, "", D1, "12.00"), _row(13, "c13", D1, None), _row(14, "x14", D1, "14.00", "c14", N),
    _row(15, "c15", D2, "15.00"), _row(16, "c20", D1, "20.50"), _row(17, "", D1, "21.00"),
    _row(18, "c22", D1, "22.00"), _row(19, "c22", D2, "22.00"),
]
FEED_B = [
    _row(101, "c01", D1, "10.00"), _row(102, "x02", D1, "20.00", "c02"), _row(103, "x03", D1, "30.00", "", "c03"),
    _row(104, "c04", D1, "40.00"), _row(105, "c05", D2, "50.00"), _row(106, "x06", D2, "60.00", "c06"),
    _row(107, "x07", D2, "70.00", N, "c07"), _row(108, "c08", D2, "80.00"), _row(109, "c09", D1, "90.00"),
    _row(110, "c09", D1, "90.00"), _row(111, "c11", D1, "11.00"), _row(112, "", D1, "12.00"),
    _row(113, "c13", D1, None), _row(114, "c14", D1, "14.00"), _row(115, "c15", D1, "15.00"),
    _row(116, "c16", D1, "16.00"), _row(117, "c17", D2, "17.00"), _row(118, "c20", D1, "20.50"),
    _row(119, "x20", D1, "20.50", "c20"), _row(120, "x21", D1, "21.00", ""), _row(121, "c22", D2, "22.00"),
]
FEED_M = [
    (201, "c16", D1, Decimal("16.00")), (202, "c18", D1, Decimal("18.00")), (203, "", D1, Decimal("12.00")),
    (204, "c01", D1, Decimal("10.00")), (205, "c14", D2, Decimal("14.00")),
]

# Expected pairs per rule and date: (a_id, b_id), or (b_id, m_id) for the movements rule.
EXPECTED_PAIRS = {
    D1: {
        "TFV_INICIAL": {(1, 101), (9, 109), (9, 110), (10, 109), (10, 110), (12, 112), (16, 118)},
        "TFV_TARJETA_REEXPEDIDA_CE": {(2, 102)},
        "TFV_TARJETA_AMPARADA": {(3, 103)},
        "TFV_TARJETA_AMPARADA_EC": {(4, 104)},
        "TFV_CDAV_MOV": {(116, 201)},
    },
    D2: {
        "TFV_INICIAL": {(19, 121)},
        "TV_INICIAL": {(5, 105), (15, 115)},
        "TV_TARJETA_REEXPEDIDA": {(6, 106)},
        "TV_TARJETA_AMPARADA": {(7, 107)},
        "TV_TARJETA_AMPARADA_EC": {(8, 108)},
    },
}
EXPECTED_OPEN = {
    D1: {"A": {5, 6, 7, 8, 13, 14, 17, 18}, "B": {111, 113, 114, 115, 119, 120}, "M": {202, 204}},
    D2: {"A": {13, 14, 17, 18}, "B": {117}, "M": {205}},
}
EXPECTED_REJECTED = {D1: {11}, D2: set()}
EXPECTED_EXPIRED = {D1: set(), D2: {111, 113, 114, 119, 120}}


def frames(spark):
    """Feeds A, B (six columns) and M (four columns) as conformed frames."""
    return (spark.createDataFrame(FEED_A, CONFORMED_SCHEMA),
            spark.createDataFrame(FEED_B, CONFORMED_SCHEMA),
            spark.createDataFrame(FEED_M, MOVEMENT_SCHEMA))
