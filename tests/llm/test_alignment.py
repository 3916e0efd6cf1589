"""Alignment of two tokenizers against a plain walk over the cuts they share."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterflow.llm.alignment import align_tokenizers, last_of_group, piece_ids
from meterflow.llm.jobs import piece_model, token_ranks

# Made up for the test: odd spaces, control strings, scripts and a sign that is lost.
TEXTS = [
    "The quick brown fox, the lazy dog.",
    "  two  spaces\n\n\tand tabs ",
    "<|endoftext|></s> are words here",
    "日本語😀 ½ é",
    "lost: \u2581",
    "",
    None,
    " ",
    "word " * 3000,
    "The quick brown fox, the lazy dog.",
]


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True  # their strings are plain text
    return found


def plain_alignment(texts, tokenizer):
    pieces, letters = piece_ids(piece_model()), byte_of_letter()
    size = lambda token: len(bytes(letters[c] for c in tokenizer.id_to_token(token)))
    rows, counts = [], Counter()
    for text in texts:
        b = pieces._model.encode(text) if text else []
        if not text or b"".join(pieces.pieces[i] for i in b) != f" {text}".encode():
            rows.append((0, 0, 0, [], ""))
            continue
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids
        by_end = [dict(zip(np.cumsum(sizes).tolist(), ids)) for sizes, ids in (([size(i) for i in a], a), ([len(pieces.pieces[i]) for i in b], b))]
        links, groups, start = [], [], 0
        for cut in sorted(by_end[0].keys() & by_end[1].keys()):
            links.append((by_end[0][cut], by_end[1][cut]))
            groups.append("|".join(",".join(str(i) for end, i in side.items() if start < end <= cut) for side in by_end))
            start = cut
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (_, b), count in counts.items():
        most[b] = max(most.get(b, 0), count)
    return [
        (a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for a, b, g, links, digest in rows
    ]


def test_alignment_matches_a_plain_walk(spark, tokenizer):
    texts = [t for t in TEXTS if not t or len(t) < 1000] + ["word " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = align_tokenizers(docs, token_ranks(), piece_model()).orderBy("doc_id").drop("doc_id").collect()
    assert [tuple(row) for row in found] == plain_alignment(texts, tokenizer)


def test_long_texts_repeated_rows_and_empty_tables(spark):
    rows = [(1, "word " * 400_000), (2, "a b"), (2, "a b"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = align_tokenizers(docs, token_ranks(), piece_model()).collect()
    assert sorted(r["n_groups"] for r in found)[:3] == [2, 2, 2] and max(r["n_a"] for r in found) > 400_000
    assert align_tokenizers(docs.limit(0), token_ranks(), piece_model()).count() == 0


def test_pointers_lead_to_the_end_of_each_group():
    a, b = last_of_group(np.array([2, 4, 6, 9, 10]), np.array([1, 3, 5, 6, 10]))
    assert a.tolist() == [3, 3, 3, 4, 4] and b.tolist() == [3, 3, 3, 3, 4]


def test_new_words_leave_nothing_in_memory():
    pieces = piece_ids(piece_model())
    pieces.encode("warm up")
    tracemalloc.start()
    for i in range(5000):
        pieces.encode(f"word{i} other{i}")  # made up for the test
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 100_000
