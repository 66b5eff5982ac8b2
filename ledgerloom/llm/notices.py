"""License notices: exact phrases, and short notices with a bounded number of typing errors.

A notice that may have k edits is split into k + 1 pieces; by the pigeonhole
principle one of them stands in the text unchanged.  The pieces are found by
plain substring search, and only the surroundings of a found piece are given to
the regex library, whose bounded-error matching confirms the notice and its
span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.text import add_columns, alphanumeric_words
from ledgerloom.sources.tables import read_table

# Phrases whose every verbatim place counts.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices, in the words that a text is compared by.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license": "gpl",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "reserved",
}

# One edit for each full run of this many characters.
CHARS_PER_EDIT = 10

PHRASE_HIT = T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType())])
NOTICE_HIT = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
    T.StructField("last_word", T.LongType()), T.StructField("edits", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])
FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("phrase_hits", T.ArrayType(PHRASE_HIT)),
    T.StructField("notice_hits", T.ArrayType(NOTICE_HIT)),
]


@dataclass(frozen=True)
class Notice:
    """A notice ready for search: its pieces with their offsets, and the bounded-error pattern."""

    label: str
    text: bytes
    edits: int
    pieces: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern  # finds the best match
    first: regex.Pattern    # finds the first one

    @classmethod
    def compile(cls, text: str, label: str, chars_per_edit: int) -> Notice:
        raw = text.encode()
        edits = len(raw) // chars_per_edit
        cuts = [len(raw) * i // (edits + 1) for i in range(edits + 2)]
        pieces = tuple((a, raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
        near = b"(?:%s){e<=%d}" % (regex.escape(raw), edits)
        return cls(label, raw, edits, pieces, regex.compile(b"(?b)" + near), regex.compile(near))


def _places(text: bytes, part: bytes) -> list[int]:
    found, at = [], text.find(part)
    while at >= 0:
        found.append(at)
        at = text.find(part, at + 1)
    return found


def _words_at(text: bytes, offsets: list[int]) -> list[int]:
    """The numbers of the words that hold some characters; words are single-spaced, after one space."""
    if not offsets:
        return []
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    return (np.searchsorted(blanks, offsets, "right") - 1).tolist()


def match_notice(text: bytes, notice: Notice) -> list[tuple]:
    """(label, first word, last word, edits, score) of each place of a notice.

    Where matches overlap, the best one near the first counts.  Each search for it
    covers two lengths of the notice at most, so that time grows with the text alone.
    """
    reach = len(notice.text) + notice.edits
    areas: list[list[int]] = []
    for start in sorted(at - offset for offset, piece in notice.pieces for at in _places(text, piece)):
        low, high = max(0, start - notice.edits), start + reach
        if areas and low <= areas[-1][1]:
            areas[-1][1] = max(high, areas[-1][1])
        else:
            areas.append([low, high])
    hits = []
    least = max(1, len(notice.text) - notice.edits)
    while areas:
        low, high = areas.pop()
        if high - low >= least and (first := notice.first.search(text, low, high)):
            low = first.start()
            found = notice.pattern.search(text, low, min(high, low + 2 * reach))
            start, end = found.span()
            # The best match can have worse ones on both sides.
            areas += [[low, start], [max(end, low + 1), high]]
            hits.append((start + (text[start:start + 1] == b" "), end - 1, sum(found.fuzzy_counts)))
    hits.sort()
    first_words, last_words = (_words_at(text, [hit[n] for hit in hits]) for n in (0, 1))
    return [(notice.label, a, b, edits, 1 - edits / len(notice.text))
            for a, b, (_, _, edits) in zip(first_words, last_words, hits, strict=True)]


def scan_text(text: bytes, phrases: list[tuple[bytes, str]], notices: list[Notice]) -> tuple[int, list, list]:
    words = alphanumeric_words(text)
    joined = b" " + b" ".join(words) + b" "
    places = [(label, at + 1) for phrase, label in phrases for at in _places(joined, phrase)]
    exact = [(label, word) for (label, _), word in zip(places, _words_at(joined, [at for _, at in places]), strict=True)]
    return len(words), exact, [hit for notice in notices for hit in match_notice(joined, notice)]


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 chars_per_edit: int = CHARS_PER_EDIT, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with every license phrase and notice of each whole text.

    ``phrases`` and ``notices`` map lower-case words, single-spaced, to labels.
    New columns: n_words; phrase_hits, each verbatim place with its first word;
    notice_hits, each place of a notice within one edit for every
    ``chars_per_edit`` characters, with its word span.  Null and empty texts
    have no words and no hits.
    """

    def prepare():
        exact = [(f" {p} ".encode(), label) for p, label in phrases.items()]
        fuzzy = [Notice.compile(n, label, chars_per_edit) for n, label in notices.items()]
        return lambda texts: list(zip(*[scan_text(t, exact, fuzzy) for t in texts], strict=True)) or [[], [], []]

    return add_columns(docs, prepare, FIELDS, keep=keep)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase counts, their first and last word, and all license labels of each document."""
    found = find_notices(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places = F.col("phrase_hits.word")
    return found.select(
        "doc_id", "n_words", F.size("phrase_hits").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(F.col("phrase_hits.label")).alias("base_labels"),
        joined(F.concat("phrase_hits.label", "notice_hits.label")).alias("labels"),
        F.greatest(F.when(F.size("phrase_hits") > 0, 1.0).otherwise(0.0),
                   F.coalesce(F.array_max("notice_hits.score"), F.lit(0.0))).alias("score"))
