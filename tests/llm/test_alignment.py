"""Alignment of two tokenizers against a byte-by-byte version over small texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from ledgerloom.llm import alignment
from ledgerloom.llm.byte_pairs import tokenizer_path

# Made up: null, empty, special-token strings, characters that only bytes can write, a text that a tokenizer
# changes (it has the mark for a space), and one that is long enough to be encoded in parts.
TEXTS = [None, "", " ", "hello  world", "hello  world", "<|endoftext|></s> <0x0A>", "aaaaaaa aaa\n\n\taé🙂 x", "a ▁ b",
         " ".join("".join(random.Random(i).choices("aeinrst ñé.", k=9)) for i in range(6000)), "Überraschung, naïve façade!"]


def byte_owners(pieces: list[bytes]) -> list[int]:
    return [n for n, piece in enumerate(pieces) for _ in piece]


def links_and_groups(a: list[int], b: list[int], a_bytes: list[bytes], b_bytes: list[bytes]) -> tuple[list, list]:
    """The tokens that own each byte tell the links; a group ends where both owners change."""
    owners = list(zip(byte_owners([a_bytes[i] for i in a]), byte_owners([b_bytes[i] for i in b]), strict=True))
    groups = [[{owners[0][0]: 0}, {owners[0][1]: 0}]]
    for (x, y), (new_x, new_y) in zip(owners, owners[1:], strict=False):
        if x != new_x and y != new_y:
            groups.append([{}, {}])
        groups[-1][0][new_x], groups[-1][1][new_y] = 0, 0
    named = ["|".join(",".join(str(ids[n]) for n in side) for ids, side in zip((a, b), g, strict=True)) for g in groups]
    return [(a[x], b[y]) for x, y in dict.fromkeys(owners)], named


@pytest.fixture(scope="module")
def expected():
    pair = alignment.TokenizerPair.read(tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    found, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        if text and "▁" not in text:
            a, b = pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)
            found[i] = (len(a), len(b), *links_and_groups(a, b, pair.a_bytes, pair.b_bytes))
            counts.update(set(found[i][2]))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    return {i: (0, 0, 0, 0, 0, 0, "") if i not in found else (
        found[i][0], found[i][1], len(found[i][3]), len(found[i][2]), sum(counts[k] == most[k[0]] for k in found[i][2]),
        sum(counts[k] for k in found[i][2]), hashlib.sha256(";".join(found[i][3]).encode()).hexdigest())
        for i in range(len(TEXTS))}


@pytest.mark.parametrize("most_pairs", [alignment.MOST_PAIRS, 0])
def test_alignment_matches_byte_owners(spark, tmp_path, expected, most_pairs):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.alignment_report(spark, str(tmp_path), most_pairs=most_pairs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.alignment_report(spark, str(tmp_path)).count() == 0
