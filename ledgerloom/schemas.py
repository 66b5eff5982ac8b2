"""Declared schemas of the source tables and of the conformed layouts."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 2)
# Sums of amounts widen to this precision.
TOTAL_TYPE = T.DecimalType(28, 2)

# Conformed layout of feeds A and B, in order; feed M keeps the first four.
CONFORMED_COLUMNS = ["id", "card", "txn_date", "amount", "reissued_card", "parent_card"]
MOVEMENT_COLUMNS = CONFORMED_COLUMNS[:4]
# Alternate card columns: a NULL or '' value in them never matches anything.
ALTERNATE_CARD_COLUMNS = frozenset({"reissued_card", "parent_card"})

CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("card", T.StringType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("reissued_card", T.StringType()),
        T.StructField("parent_card", T.StringType()),
    ]
)
MOVEMENT_SCHEMA = T.StructType(CONFORMED_SCHEMA.fields[:4])

# Open items of all feeds in one table: the feed letter plus the six columns.
OPEN_ITEMS_SCHEMA = T.StructType([T.StructField("feed", T.StringType())] + CONFORMED_SCHEMA.fields)

FEED_A_SCHEMA = T.StructType(
    [
        T.StructField("idconsecutivo", T.LongType()),
        T.StructField("nrocuenta", T.StringType()),
        T.StructField("fechacomprobanteok", T.DateType()),
        T.StructField("valorok", AMOUNT_TYPE),
        T.StructField("tarjeta_2", T.StringType()),
        T.StructField("tarjamparadora", T.StringType()),
        T.StructField("cod_comercio", T.StringType()),
        T.StructField("descripcion", T.StringType()),
        T.StructField("fecha_carga", T.TimestampNTZType()),
    ]
)
FEED_B_SCHEMA = T.StructType(
    [
        T.StructField("idconsecutivo", T.LongType()),
        T.StructField("tnum_tarje", T.StringType()),
        T.StructField("fec_proc_ok", T.DateType()),
        T.StructField("valor", AMOUNT_TYPE),
        T.StructField("tarjeta_2", T.StringType()),
        T.StructField("tarjamparadora", T.StringType()),
        T.StructField("canal", T.StringType()),
        T.StructField("fecha_carga", T.TimestampNTZType()),
    ]
)
FEED_M_SCHEMA = T.StructType(
    [
        T.StructField("idconsecutivo", T.LongType()),
        T.StructField("numtarjeta_mov", T.StringType()),
        T.StructField("fechacomprobanteok", T.DateType()),
        T.StructField("valorok", AMOUNT_TYPE),
        T.StructField("tipo_mov", T.StringType()),
        T.StructField("referencia", T.StringType()),
        T.StructField("fecha_carga", T.TimestampNTZType()),
    ]
)
MATCH_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("left_feed", T.StringType()),
        T.StructField("left_key", T.StringType()),
        T.StructField("right_feed", T.StringType()),
        T.StructField("right_key", T.StringType()),
        T.StructField("same_date", T.BooleanType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)
COLUMN_MAP_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

SOURCE_SCHEMAS = {
    "feed_a": FEED_A_SCHEMA,
    "feed_b": FEED_B_SCHEMA,
    "feed_m": FEED_M_SCHEMA,
    "backlog_a": CONFORMED_SCHEMA,
    "backlog_b": CONFORMED_SCHEMA,
    "match_rules": MATCH_RULES_SCHEMA,
    "column_map": COLUMN_MAP_SCHEMA,
}

# Raw table of each feed letter, and the raw column holding its transaction date
# and load time (used for date pushdown and the arrival reports).
FEED_TABLES = {"A": "feed_a", "B": "feed_b", "M": "feed_m"}
BACKLOG_TABLES = {"A": "backlog_a", "B": "backlog_b"}
LOAD_TIME_COLUMN = "fecha_carga"
