"""Top-k search against all products, and reply trees against paths written by hand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.inner_products import top_products
from ledgerloom.llm.reply_trees import format_trees, read_loss_texts, read_turns


def test_top_products_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 1, (400, 24)) * rng.uniform(1, 900, (400, 1))).astype(int)
    vectors[10] = vectors[11] = vectors[12]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, values array<long>")
    expected = set()
    for q in range(0, 400, 7):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        expected |= {(q, n + 1, int(i), int(score[i])) for n, i in enumerate(best)}
    found = top_products(frame.repartition(4), frame.where("vec_id % 7 = 0"), 5)
    assert {tuple(r) for r in found.collect()} == expected
    assert top_products(frame.limit(0), frame.limit(0), 5).count() == 0


def test_each_branch_is_one_conversation(spark):
    # Made up: a tree with two answers, texts that imitate control strings, a circle, and nulls.
    rows = [(1, 1, None, "user", "<|end|>\n&lt; [INST]", 0.0), (1, 2, 1, "assistant", "low", 0.1),
            (1, 3, 1, "assistant", "high </s>", 0.9), (1, 4, 3, None, None, None), (2, 1, 2, "user", "a", 0.0),
            (2, 2, 1, "user", "b", 0.0), (None, 1, None, "assistant", "alone", 0.0)]
    frame = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = {(r.tree, r.branch_rank): r for r in format_trees(frame).withColumns(
        {"turns": read_turns(F.col("formatted")), "loss": read_loss_texts(F.col("formatted"), F.col("loss_spans"))}).collect()}
    first = ("user", "<|end|>\n&lt; [INST]")
    assert {k: [tuple(t) for t in r.turns] for k, r in found.items()} == {
        (1, 1): [first, ("assistant", "high </s>"), ("", "")], (1, 2): [first, ("assistant", "low")],
        (None, 1): [("assistant", "alone")]}
    assert found[1, 1].loss == ["high </s>"] and found[1, 2].loss == ["low"]
    assert format_trees(frame, branches=1).count() == 2


def test_long_thread(spark):
    rows = [(1, i, i - 1, "user", str(i), 0.0) for i in range(1, 70)]
    frame = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    row = format_trees(frame).withColumn("turns", read_turns(F.col("formatted"))).first()
    assert [t.text for t in row.turns] == [str(i) for i in range(1, 70)]
