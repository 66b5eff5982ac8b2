"""Rows that a corpus seldom holds, and reports against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import math
import re
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import backoff, inner_products, language, notices, toxicity
from ledgerloom.llm.reply_trees import format_trees, read_turns


def test_queries_of_another_length_leave_the_others_alone(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, [5, 6, 7]), (4, [1, 1, 1]), (5, []), (None, [9, 9])]
    frame = spark.createDataFrame(rows, "vec_id long, values array<long>")
    found = {tuple(r) for r in inner_products.top_products(frame, frame, 3).collect()}
    assert found == {(1, 1, 2, 11), (2, 1, 1, 11), (3, 1, 4, 18), (4, 1, 3, 18)}
    assert inner_products.top_products(frame, frame.where("vec_id IS NULL"), 3).count() == 0


def test_similar_vectors_round_down_and_skip_unsound_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 1, (210, 6)))]
    rows[7], rows[8], rows[9] = (7, None), (8, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (9, [math.inf] * 6)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    sound = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i not in (7, 8, 9)}
    expected = set()
    for q in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v, strict=True)), i) for i, v in sound.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])}
    assert {tuple(r) for r in inner_products.similar_vectors(spark, str(tmp_path)).collect()} == expected


def test_roles_that_imitate_marks_are_read_back(spark):
    # Made up: roles that look like parts of the template.
    roles = ["end", "&#101;nd", "a|>\nb", "<|end|>\n", "&#124;"]
    frame = spark.createDataFrame([(1, i, i - 1, r, f"text {i}", 0.0) for i, r in enumerate(roles)],
                                  "tree long, node long, parent long, role string, text string, score double")
    turns = format_trees(frame).select(read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [(t.role, t.text) for t in turns] == [(r, f"text {i}") for i, r in enumerate(roles)]


def test_time_for_notices_grows_with_the_text_alone():
    notice = notices.Notice.compile("all rights reserved", "reserved", notices.CHARS_PER_EDIT)

    def seconds(places: int) -> float:
        start = time.perf_counter()
        # Made up: the same typing error over and over.
        assert len(notices.match_notice(b" all rights reservd" * places + b" ", notice)) == places
        return time.perf_counter() - start

    seconds(100)
    assert seconds(8_000) < 20 * seconds(1_000)


def test_phrases_match_a_search_word_by_word(spark, tmp_path):
    texts = ["CC BY, cc-by; General  Public\nLicense", None, "", "accc by cc byte", "all rights all rights reserved cc by cc by"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row in notices.license_report(spark, str(tmp_path)).collect():
        words = re.findall(r"[a-z0-9]+", (texts[row.doc_id] or "").lower())
        places = [(i, label) for phrase, label in labels.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_chain_without_labels_puts_no_text_in_a_category(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, toxic int")
    chain = toxicity.train_on(frame, frame, ["toxic"])
    assert toxicity.score(frame.drop("toxic"), chain).first().toxic < chain.levels[0]


def test_texts_with_a_common_header_are_in_all_folds():
    header = b"the same header " * 20
    assert set(toxicity._features([header + hashlib.md5(bytes([i])).hexdigest().encode() for i in range(60)])[1]) == {0, 1, 2}


def test_few_rows_are_enough_to_tell_languages_apart(spark):
    # Made up: two languages with words of their own.
    rng = np.random.default_rng(1)
    words = {"aa": ["kor", "mel", "tarn", "vosk", "drem"], "bb": ["lia", "oue", "sai", "neo", "iua"]}
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i, lang in enumerate(["aa", "bb"] * 12)]
    model = language.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict([b"vosk tarn kor", b"oue neo lia"])[0] == ["aa", "bb"]


def test_a_column_named_block_is_kept(spark):
    frame = spark.createDataFrame([(1, "a b", True, "x")], "doc_id long, text string, learn boolean, block string")
    assert backoff.score_texts(frame).first().block == "x"
