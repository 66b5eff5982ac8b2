"""The factorisation machine against all pairs and unseen rows; whitening against a plain eigenvalue solver."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from ledgerloom.llm import quality, whitening


def test_linear_time_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(2)
    weights, vectors, values = rng.normal(size=9), rng.normal(size=(9, 3)), rng.normal(size=7)
    columns, starts = np.array([0, 3, 4, 8, 1, 2, 3]), np.array([0, 4])
    expected = []
    for row in (range(4), range(4, 7)):
        pairs = sum(vectors[columns[i]] @ vectors[columns[j]] * values[i] * values[j] for i in row for j in row if i < j)
        expected.append(0.5 + sum(weights[columns[i]] * values[i] for i in row) + pairs)
    assert np.allclose(quality.pair_scores(columns, values, starts, 0.5, weights, vectors)[0], expected)


def made_up_document(i: int) -> tuple[int, str, int]:
    """Every fourth text is junk: words with marks, or one line again and again."""
    rng = random.Random(i)
    words = ["".join(rng.choices("aeinrstlo", k=rng.randrange(2, 9))) for _ in range(rng.randrange(3, 200))]
    if i % 4:
        return i, " ".join(words).capitalize() + ".", 1
    return i, "\n".join([" | ".join(words[:6])] * 9) if i % 8 else " ".join(w + "###" for w in words), 0


@pytest.fixture(scope="module")
def judged(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("quality"))
    made = [made_up_document(i) for i in range(800)]
    rows = [(i, text, len(text), "x") for i, text, _ in made] + [(None, None, None, None), (9_000, "", 0, None), (9_001, "?", 1, "y")]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, good) for i, _, good in made] + [(None, 1), (5, None), (6, 1), (70_000, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return {i: good for i, _, good in made}, quality.quality_report(spark, folder).collect()


def test_quality_of_unseen_documents(judged):
    labels, rows = judged
    assert len(rows) == len(labels) + 3 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id in labels]
    assert len(unseen) > 100 and sum(r.predicted == labels[r.doc_id] for r in unseen) >= 0.97 * len(unseen)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = quality.train_on(docs, spark.createDataFrame([], "doc_id long, quality int"), "quality")
    assert [r.score for r in quality.score(docs, model).collect()] == [0.5, 0.5]


@pytest.mark.parametrize("matrix", [np.zeros((3, 3)), np.eye(4), np.ones((4, 4)), np.diag([2.0, 2, 1]), np.array([[7.0]]),
                                    np.cov(np.random.default_rng(1).normal(size=(40, 90)))])
def test_components_match_a_plain_solver(matrix):
    values, axes = whitening.principal_components(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(matrix)), atol=1e-12)
    assert np.allclose(axes * values @ axes.T, matrix, atol=1e-12)


def test_whitened_embeddings_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]
    good = [(i, v.tolist()) for i, v in enumerate([*vectors, *vectors[:1].repeat(50, 0)])]
    # Made up: vectors that can't be used, one of them shorter than the others.
    bad = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, [1.0]), (905, [])]
    spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, str(tmp_path)).collect()}
    whole = np.floor(256 * np.array([v for _, v in good])).astype(int)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = np.abs((whole - fit.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    assert set(found) == {(i, c) for i, _ in good for c in (1, 2, 3, 4)}
    assert np.allclose([[abs(found[i, c].whitened) for c in (1, 2, 3, 4)] for i, _ in good], expected, atol=1e-9)
    assert [found[i, 1].deviation for i, _ in good] == ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    row = found[0, 2]
    assert row.n == 300 and row.identity_error < 1e-9 and np.isclose(row.explained, values[-2] / values.sum())


def test_vectors_without_variance_or_rows(spark, tmp_path):
    one = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, None)], "vec_id long, values array<long>")
    model = whitening.fit_whitening(one)
    assert model.count == 1 and [r.whitened for r in whitening.whiten(one, model).orderBy("vec_id").collect()] == [[], [], None]
    assert whitening.fit_whitening(one.limit(0)) is None
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
