"""Sink behaviour: replace, staged replace, append, traces, routing, stage views."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom.session import work_folder
from ledgerloom.sinks.tables import Database, Output, route_outputs
from ledgerloom.sources.views import StageViews


@pytest.fixture
def store(spark):
    name = f"sinks_{uuid.uuid4().hex}"
    return Database(spark, name, work_folder(spark, name))


def _df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, card string")


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_replace_creates_then_replaces_and_keeps_schema(spark, store):
    store.replace("t", _df(spark, [(1, "a"), (2, "b")]))
    assert _ids(store.read("t")) == [1, 2]
    store.replace("t", spark.createDataFrame([("c", 3)], "card string, id int"))
    back = store.read("t")
    assert _ids(back) == [3] and back.columns == ["id", "card"] and back.schema["id"].dataType.typeName() == "long"
    store.replace("t", _df(spark, []))
    assert store.exists("T") and store.read("t").count() == 0


def test_staged_replace_may_read_its_own_target(spark, store):
    store.replace("open_a", _df(spark, [(1, "a"), (2, "b"), (3, "c")]))
    store.replace("open_a", store.read("open_a").filter(F.col("id") >= 2))
    assert _ids(store.read("open_a")) == [2, 3] and store.tables() == ["open_a"]


def test_rows_of_earlier_sessions_are_kept_and_a_failed_replace_changes_nothing(spark, store):
    store.replace("t", _df(spark, [(1, "a")]))
    later = Database(spark, store.name)
    with pytest.raises(Exception, match="made up"):
        later.replace("t", _df(spark, [(2, "b")]).withColumn("card", F.raise_error(F.lit("made up"))))
    assert _ids(spark.table(f"{store.name}.T")) == [1]
    later.replace("t", _df(spark, [(3, "c")]))
    kept = [t for t in later.tables() if "before" in t]
    assert _ids(later.read("t")) == [3] and len(kept) == 1 and _ids(later.read(kept[0])) == [1]


def test_append_twice_traced_and_empty_append(spark, store):
    written = [store.append("m", _df(spark, [(1, "a")]), stage="S1"), store.append("m", _df(spark, [(1, "a")]), stage="S2"),
               store.append("m", _df(spark, []), stage="S3"), store.replace("n", _df(spark, [(1, "a"), (2, "b")])),
               store.replace("n", store.read("n").where("id = 2"))]
    assert written == [1, 1, 0, 2, 1]
    assert _ids(store.read("m")) == [1, 1]
    assert sorted(r["stage"] for r in store.read("m_trace").collect()) == ["S1", "S2"]
    store.append("empty", _df(spark, []))
    assert store.exists("empty") and store.read("empty").count() == 0


def test_append_aligns_columns_by_name(spark, store):
    store.append("t", _df(spark, [(1, "a")]))
    store.append("t", spark.createDataFrame([("b", 2)], "card string, id bigint"))
    assert sorted((r["id"], r["card"]) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]


def test_unknown_write_mode_is_an_error(spark, store):
    with pytest.raises(ValueError):
        store.write("t", _df(spark, [(1, "a")]), "upsert")


def test_routes_may_overlap(spark, store):
    df = _df(spark, [(1, "a"), (2, "b"), (3, None)])
    routed = route_outputs(df, [Output("small", ["id <= 2"]), Output("has_a", ["card = 'a'"]),
                                Output("none", ["id > 10"])], store)
    assert _ids(routed["small"]) == [1, 2] and _ids(routed["has_a"]) == [1] and _ids(routed["none"]) == []


def test_stage_view_refuses_permanent_names_and_releases(spark, store):
    store.replace("Ledger_T", _df(spark, [(1, "a")]))
    with StageViews(spark, [store.name]) as stage:
        with pytest.raises(ValueError):
            stage.register("LEDGER_t", _df(spark, [(2, "b")]))
        stage.register("tmp_view", _df(spark, [(2, "b")]))
        stage.register("tmp_view", _df(spark, [(3, "c")]))
        assert _ids(spark.table("TMP_VIEW")) == [3]
    assert not spark.catalog.tableExists("tmp_view")


def test_routed_views_keep_their_rows_until_the_next_stage(spark, store):
    store.replace("taken", _df(spark, []))
    stage = StageViews.begin(spark, [store.name])
    df = _df(spark, [(1, "a"), (2, "b")])
    with pytest.raises(ValueError):
        route_outputs(df, [Output("taken", mode="view")], stage=stage)
    routed = route_outputs(df, [Output("some", ["id = 2"], mode="view")], stage=stage)
    assert _ids(routed["some"]) == _ids(spark.table("some")) == [2]
    StageViews.begin(spark)
    assert not spark.catalog.tableExists("some")
