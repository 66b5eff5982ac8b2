"""Text operators on small made-up documents: brute force, round trips, and accuracy on unseen rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ledgerloom.llm import backoff, byte_pairs, contamination, language, near_copies, notices, repeats, toxicity
from ledgerloom.llm.text import alphanumeric_words, spaced_words

SCHEMA = "doc_id long, text string, n_words string"


def random_words(seed: int, n: int, size: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


PASSAGE = " ".join(random_words(1, 60))
# Made up: nulls, empty and very long texts, copies, and a passage that several documents share.
TEXTS = [None, "", "  \n", "one", PASSAGE, PASSAGE, f"Start {PASSAGE} end", " ".join(random_words(2, 5000)),
         f"{' '.join(random_words(3, 30))}\n{PASSAGE} {PASSAGE}", "é ü x", PASSAGE.replace("w", "v", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_every_window_compared(docs, none):
    first, expected = {}, {}
    for i, text in enumerate(TEXTS):
        words = spaced_words((text or "").encode())
        gone = set()
        for j in range(len(words) - 19):
            if first.setdefault(tuple(words[j:j + 20]), (i, j)) != (i, j):
                gone |= set(range(j, j + 20))
        expected[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    rows = repeats.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows if r.n_removed or r.doc_id in (0, 1, 3)} == {
        i: e for i, e in expected.items() if e[1] or i in (0, 1, 3)}
    assert repeats.without_repeats(none).count() == 0


def test_near_copies_match_all_pairs(docs, none):
    sets = {i: set(near_copies.gram_set((t or "").encode(), 3).tolist()) for i, t in enumerate(TEXTS)}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len(set(label.values())) < len(label)
    assert near_copies.near_copy_groups(none).count() == 0


def test_passages_found_whatever_the_number_of_slices(spark, docs, none):
    items = spark.createDataFrame([(1, PASSAGE), (2, "One"), (3, None), (4, " ".join(random_words(2, 5000)[100:115]))],
                                  "item_id long, text string")
    whole = {r.doc_id: (r.hit_spans, r.item_ids) for r in contamination.find_passages(spark, docs, items).collect()}
    assert whole[3] == ([[0, 1]], ["2"]) and whole[0] == ([], [])
    assert whole[6] == ([[1, 61]], ["1"]) and whole[7] == ([[100, 115]], ["4"])
    sliced = contamination.find_passages(spark, docs, items, slice_bytes=100).collect()
    assert {r.doc_id: (r.hit_spans, r.item_ids) for r in sliced} == whole
    assert contamination.find_passages(spark, none, items).count() == 0


def test_longest_match_is_taken_over_all_items(spark):
    opening, ends = " ".join(random_words(4, 15)), [" ".join(random_words(i, 20)) for i in range(20, 26)]
    items = spark.createDataFrame([*[(i, f"{opening} {e}") for i, e in enumerate(ends)], (9, "short one")],
                                  "item_id long, text string")
    texts = [*[f"x {opening} {e} y" for e in ends], f"{opening} short one", "a short one", f"{opening} {ends[3][:20]}"]
    found = contamination.find_passages(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    whole = 15 + 20
    cut = 15 + sum(a == b for a, b in zip(ends[3][:20].split(), ends[3].split(), strict=False))
    assert [r.longest_match for r in found.orderBy("doc_id").collect()] == [whole] * 6 + [15, 2, cut]


def test_automaton_probabilities_add_up_to_one(spark):
    texts = ["a b a c", "a b", "c", None]
    vocabulary = {w for t in texts for w in (t or "").split()}
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, f"a {w}", False) for i, w in enumerate(
        [*sorted(vocabulary), "unseen"])] + [(200, "a", False), (300, "a", None)]
    found = {r.doc_id: r for r in backoff.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"),
                                                      backoff=2.0, order=2).collect()}
    # After "a" comes a known word, an unknown one or the end; the end after each word is taken out again.
    words = np.array([0.0, 1.0])
    total, distinct = 11, len(vocabulary) + 1
    assert found[0].train_tokens == total and found[0].n_tokens == 5 and found[3].n_tokens == 1
    counts = {"a": 3, "b": 2, "c": 2, "unseen": 0, "": 4}
    pairs = {("a", "b"): 2, ("a", "c"): 1, ("b", "a"): 1, ("b", ""): 1, ("c", ""): 2, ("", "a"): 2, ("", "c"): 1, ("", ""): 1}

    def chance(before: str, word: str) -> float:
        share = (counts[word] + 1) / (total + distinct + 1)
        return (pairs.get((before, word), 0) + 2.0 * share) / (counts[before] + 2.0)

    assert sum(chance("a", w) for w in counts) == pytest.approx(words.sum())
    for row in found.values():
        if row.doc_id >= 100:
            path = ["", *rows[[r[0] for r in rows].index(row.doc_id)][1].split(), ""]
            expected = sum(np.log10(chance(a, b)) for a, b in zip(path, path[1:], strict=False))
            assert row.score == pytest.approx(expected)


@pytest.mark.parametrize("block_bytes", [backoff.BLOCK_BYTES, 100])
def test_scores_use_the_two_words_before(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", block_bytes)
    texts = [None, "", *[" ".join(random_words(i, 30, 3)) for i in range(6)], "w0 w1 new w1 w2", "w2"]
    rows = [(i, t, i % 3 != 2) for i, t in enumerate(texts)]
    found = backoff.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), backoff=2.0)
    paths = [["", *(t or "").split(), ""] for t in texts]
    learned = [p for i, p in enumerate(paths) if i % 3 != 2]
    tokens = [w for p in learned for w in p[1:]]

    def chance(before: list[str], word: str) -> float:
        if not before:
            return (tokens.count(word) + 1) / (len(tokens) + len(set(tokens)) + 1)
        n = len(before)
        after = [p[i + n] for p in learned for i in range(len(p) - n) if p[i:i + n] == before]
        return (after.count(word) + 2.0 * chance(before[1:], word)) / (len(after) + 2.0)

    for row in found.collect():
        path = paths[row.doc_id]
        assert row.score == pytest.approx(sum(np.log10(chance(path[max(0, i - 2):i], path[i])) for i in range(1, len(path))))


def test_automata_of_a_block_are_built_for_a_few_texts_at_a_time(monkeypatch):
    texts = pa.table({"doc_id": range(40), "text": [" ".join(random_words(i, 50, 90)) for i in range(40)], "learn": [True] * 40})
    asked = backoff._ask(2, 3, 17)((pa.scalar(0),), texts)
    answers = pa.concat_tables([backoff._answer((pa.scalar(b),), asked.filter(pc.field("bucket") == b)) for b in range(6)])
    schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n", "known", "total")],
                        ("base", pa.float64()), ("score", pa.float64())])
    build, sizes = backoff.Automaton.build, []
    monkeypatch.setattr(backoff.Automaton, "build", lambda counts, *rest: sizes.append(len(counts[2])) or build(counts, *rest))

    def score(tokens_at_once: int) -> list[dict]:
        monkeypatch.setattr(backoff, "PART_TOKENS", tokens_at_once, raising=False)
        return backoff._score(2, 3, 17, 2040, 91, 2.0, ["doc_id"], schema)((pa.scalar(0),), texts, answers).to_pylist()

    whole = score(10_000)
    del sizes[:]
    assert score(200) == whole
    assert max(sizes) <= 200


def test_tokens_equal_those_of_the_tokenizers_library(spark, docs):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(byte_pairs.tokenizer_path())
    odd = ["<|endoftext|>a <|endoftext|>", "a\x1cb  \n\n c's", "z" * 3000, "é" * 33, "　x\x85", "😀 ١٢"]
    texts = [t or "" for t in TEXTS] + odd
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = byte_pairs.Vocabulary.read(byte_pairs.tokenizer_path())
    coded = byte_pairs.encode(frame, vocabulary, decoded="at_once")
    for row in byte_pairs.decode(coded, vocabulary).collect():
        assert row.at_once == row.decoded
        assert row.token_ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id]
    assert os.path.basename(byte_pairs.tokenizer_path()) == "byte_bpe_50k.json"


def test_notices_survive_typing_errors(spark, none):
    texts = ["Licenced under the Apache Licence, Version 2.0.", "cc by cc-by", None, "plain text about nothing",
             "x y All rights reserved"]
    found = {r.doc_id: r for r in notices.find_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(h.label, h.first_word, h.last_word, h.edits) for h in found[0].notice_hits] == [("apache-2.0", 0, 7, 2)]
    assert [h.word for h in found[1].phrase_hits] == [0, 2] and not found[2].notice_hits and not found[3].notice_hits
    assert [(h.label, h.word) for h in found[4].phrase_hits] == [("reserved", 2)]
    assert notices.find_notices(none).count() == 0


def test_notices_before_a_better_match_are_found():
    notice = notices.Notice.compile("all rights reserved", "reserved", notices.CHARS_PER_EDIT)
    # Made up: the first notice has a typing error.
    hits = notices.match_notice(b" all rights reservd all rights reserved all rights reservd ", notice)
    assert [h[1:4] for h in hits] == [(0, 2, 1), (3, 5, 0), (6, 8, 1)]


def test_language_of_unseen_texts(spark, none):
    stems = {"xx": "kor mel tav", "yy": "uio eai aou"}
    rows = [(i, " ".join(random.Random(i).choices(stems[lang].split(), k=20)), lang)
            for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    model = language.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(1, "mel kor tav mel"), (2, "aou uio uio eai"), (3, None), (4, "12 !?")],
                                   "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(unseen, model).collect()}
    assert found == {1: "xx", 2: "yy", 3: "und", 4: "und"}
    assert language.train_on(none.selectExpr("doc_id", "text", "n_words AS lang")).languages == []


def test_language_is_learned_from_the_ends_of_long_texts(spark):
    rows = [(i, "12 " * 1000 + ("kor mel tav " if i % 2 else "uio eai aou ") * 200, ("yy", "xx")[i % 2]) for i in range(100)]
    model = language.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict([b"mel kor tav mel", b"aou uio uio eai"])[0] == ["xx", "yy"]
    counts = language.gram_counts(b"kor mel " * 300)
    assert counts.max() > 255 and (language.unpack_counts(language.pack_counts(counts)) == counts).all()


def test_chain_finds_telling_words_in_unseen_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        # Made up: "grubble" stands for an insult.
        rows.append((i, " ".join(random_words(i + 10, 40) + ["grubble"] * toxic), int(toxic), int(rng.random() < 0.5)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, noise int")
    chain = toxicity.train_on(frame, frame, ["noise", "toxic"])
    texts = [" ".join(random_words(9000 + i, 40) + ["Grubble!"] * (i % 2)).encode() for i in range(60)] + [b""]
    found = chain.predict(texts)[1] >= chain.levels[1]
    assert found.tolist() == [bool(i % 2) for i in range(60)] + [False]
    assert alphanumeric_words(b"Grubble!") == [b"grubble"]


def test_chain_learns_from_the_ends_of_long_texts(spark):
    rows = []
    for i in range(80):
        # Made up: "grubble" stands for an insult, after more than 20,000 characters.
        rows.append((i, " ".join(random_words(i + 10, 5000) + ["grubble"] * (i % 2)), i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.train_on(frame, frame, ["toxic"])
    clean, toxic = chain.predict([b"w1 w2 w3", b"w1 w2 w3 grubble"])[0]
    assert toxic > clean


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    first, second, third = (" ".join(random_words(n, 80)) for n in (11, 12, 13))
    # Made up: repeated and null ids, of which one has a copy and a text of its own.
    rows = [(1, first), (1, first), (2, first), (2, second), (None, third), (None, third), (None, None), (5, ""), (5, "")]
    kept = near_copies.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(r.text or "-" for r in kept) == sorted([first, second, third, "-", "-", "-"])
    assert (2, second) in {tuple(r) for r in kept}


def test_documents_without_repeats_keep_their_columns(spark):
    # Made up: columns that have the names of the operator's own.
    rows = [(1, PASSAGE, "x", 7), (2, f"new  words {PASSAGE}", "y", 8), (3, PASSAGE, "z", 9), (4, None, None, None), (5, "a  b", "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, block string, n_words long").repartition(2)
    kept = repeats.remove_repeats(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id: tuple(r)[1:] for r in kept.collect()} == {
        1: (PASSAGE, "x", 7), 2: ("new words", "y", 8), 4: (None, None, None), 5: ("a  b", "", 0)}
