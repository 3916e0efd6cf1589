"""SimHash fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from meterflow.llm.components import connected_components
from meterflow.llm.simhash import GrayIndex, drop_near_duplicates, linked_codes, near_duplicate_groups, text_fingerprint


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes: list[int], bits: int) -> list[int]:
    label = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= bits and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("text", ["", "  ", "One", "one TWO", "a b c d e a b c d e", "É é x y\tz\nw", None])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert text_fingerprint(text) == plain_fingerprint(text)


def near_codes(seed: int) -> list[int]:
    """Random codes, and a crowd around two of them."""
    draw = random.Random(seed)
    codes = {draw.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for centre in list(codes)[:2]:
        for _ in range(300):
            code = centre
            for bit in draw.sample(range(64), draw.randint(1, 6)):
                code ^= 1 << bit
            codes.add(code)
    return sorted(codes)


def test_index_finds_the_same_classes_as_all_pairs():
    codes = near_codes(1)
    gray = lambda x: x ^ x >> 1 ^ x >> 2  # any order gives the same classes
    codes.sort(key=gray)
    found = GrayIndex(np.array(codes, np.uint64), np.zeros(len(codes), int)).classes(3)
    assert found.tolist() == plain_components(codes, 3)


@pytest.mark.parametrize("limit", [1 << 18, 40])
def test_links_join_the_same_components_as_all_pairs(spark, limit):
    codes = near_codes(2)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(c,) for c in signed], "code long")
    roots = {r["node"]: r["root"] for r in connected_components(linked_codes(rows, 3, limit)).collect()}
    expected = plain_components(codes, 3)
    groups = {}
    for code, label in zip(signed, expected):
        groups.setdefault(label, set()).add(roots.get(code, code))
    assert all(len(found) == 1 for found in groups.values())
    assert len(set(map(min, groups.values()))) == len(groups)


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text), (9, text + " w300"), (7, None), (8, ""), (2, "other words here"), (None, text), (3, text)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, code string")
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    group = {r["doc_id"]: r["component_id"] for r in found}
    assert group == {5: 3, 3: 3, 9: 3, None: 3, 7: 7, 8: 7, 2: 2}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 7]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_chain_and_star_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert len({roots[i] for i in range(41)}) == 1
    assert len({roots[i] for i in range(100, 160)}) == 1
    assert len(set(roots.values())) == 2 and 200 not in roots
