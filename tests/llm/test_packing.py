"""Token pieces against the tokenizer, and packing against its limits."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterflow.llm.jobs import token_ranks
from meterflow.llm.packing import best_fit, pack_pieces, sequence_tokens, sequences_needed, token_ids, token_pieces

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    found.encode_special_tokens = True
    return found


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t.,'aé1 #x\x1c\x85"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_ids_are_those_of_the_tokenizer(tokenizer, text):
    ids = np.frombuffer(token_ids(token_ranks()).encode(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 100), max_size=80))
def test_best_fit_fills_without_gaps_and_bound_holds(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset, free = best_fit(lengths, 100)
    assert sequences_needed(lengths, 100) <= len(free)
    for s in range(len(free)):
        parts = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == s))
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) == 100 - free[s] <= 100


def test_bound_knows_that_large_pieces_stand_alone():
    assert sequences_needed(np.array([51] * 10), 100) == 10
    assert sequences_needed(np.array([34] * 9), 100) == 5


def test_whole_documents_are_packed_once(spark, tokenizer):
    texts = [None, "", "one two", "long words follow " * 900, "x" * 5000] + [f"text {i} " * (i % 50 + 1) for i in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(2, "one two"), (None, "no name")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, offset int")
    pieces = token_pieces(docs, token_ranks(), 128, with_ids=True)
    packed = pack_pieces(pieces.drop("ids"), 128, pieces_per_partition=100).collect()
    assert len(packed) == pieces.count()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in rows[: len(texts)]:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        found = {(r["piece"], r["start"], r["length"]): r["ids_crc32"] for r in by_doc[i]}
        assert sum(length for _, _, length in found) == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for (_, s, n), crc in found.items())
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r["offset"])
        assert [p["offset"] for p in parts] == [sum(q["length"] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p["length"] for p in parts) <= 128
    assert len(by_sequence) <= 1.02 * sequences_needed(np.array([r["length"] for r in packed]), 128) + 1
    tokens = sequence_tokens(spark.createDataFrame(packed), pieces).collect()
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in tokens} == {
        s: sum(p["length"] for p in parts) for s, parts in by_sequence.items()
    }
    assert pack_pieces(pieces.drop("ids").limit(0), 128).count() == 0
