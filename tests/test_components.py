"""Connected components against answers that follow from the edges' shape."""

from __future__ import annotations

from ledgerloom.functions.components import component_labels


def test_long_descending_chain_ends_at_its_smallest_node(spark):
    edges = [(i, i - 1) for i in range(200, 1, -1)] + [(500, 500), (None, 3), (301, 300)]
    found = dict(component_labels(spark.createDataFrame(edges, "a int, b int")).collect())
    assert found == {i: 1 for i in range(1, 201)} | {500: 500, 300: 300, 301: 300}


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a int, b int")).collect() == []
