"""Mixing, licence scans, chat formatting and fingerprints on small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
import regex
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.llm.chat import content_text, format_conversations, learned_texts, read_turns, text_parts
from meterflow.llm.license_texts import LICENSE_TEXTS
from meterflow.llm.licenses import scan_licenses
from meterflow.llm.mixing import leaf_budgets, mix_sources
from meterflow.llm.syncmers import anchors, fingerprint, likeness


def plain_budgets(tree, weights, total, path=()):
    """Divide ``total`` among the children of a tree of nested dicts; leaves hold their room."""
    if not isinstance(tree, dict):
        return {path: total}
    room = lambda t: sum(map(room, t.values())) if isinstance(t, dict) else t
    open_, given = dict(tree), {}
    while open_:
        rest = total - sum(given.values())
        weight = {k: weights.get((*path, k), 1.0) for k in open_}
        share = {k: rest * weight[k] / sum(weight.values()) for k in open_}
        full = [k for k in open_ if room(open_[k]) <= share[k]]
        if not full:
            given |= share
            break
        for k in full:
            given[k] = room(open_.pop(k))
    return {leaf: b for k, t in tree.items() for leaf, b in plain_budgets(t, weights, given[k], (*path, k)).items()}


def test_shortages_go_to_siblings_before_ancestors(spark):
    tree = {"web": {"en": {"a": 900, "b": 10}, "de": {"c": 50}}, "books": {"en": {"d": 400}, "fr": {"e": 30, "f": 5}}}
    leaves = [(d, l, s, n) for d, x in tree.items() for l, y in x.items() for s, n in y.items()]
    weights = {("books",): 3.0, ("web", "en"): 2.0, ("books", "fr"): 5.0}
    rows = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    for total in (0, 100, 600, 1000, 5000):
        found = {r["leaf"]: r["budget"] for r in leaf_budgets(rows, ("domain", "lang", "source"), weights, total, 1).collect()}
        expected = plain_budgets(tree, weights, min(total, 1395))
        for (d, l, s), budget in expected.items():
            assert found[f'["{d}","{l}","{s}"]'] == pytest.approx(budget, abs=1e-6)


def test_each_source_gives_a_prefix_of_seeded_epochs(spark):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "big" if i % 3 else None) for i in range(3000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, tokens long")
    size = {i: i % 7 + 1 for i in range(3000)}
    chosen = mix_sources(docs, ["source"], {(None,): 3.0}, 0.9, max_epochs=2, seed=1)
    assert chosen.columns[:4] == docs.columns
    taken, times = defaultdict(int), defaultdict(int)
    for r in chosen.select("doc_id", "epoch").collect():
        taken["big" if r["doc_id"] % 3 else None] += size[r["doc_id"]]
        times[r["doc_id"]] += 1
    total = 0.9 * sum(size.values())
    available = sum(n for i, n in size.items() if i % 3 == 0)
    wanted = min(0.75 * total, 2 * available)
    assert wanted - 20 <= taken[None] <= wanted + 1e-6
    assert total - wanted - 20 <= taken["big"] <= total - wanted + 1e-6
    assert {times[i] for i in range(0, 3000, 3)} <= {1, 2} and max(times[i] for i in range(3000) if i % 3) == 1
    assert mix_sources(docs.limit(0), ["source"], {}).count() == 0


def test_licences_are_found_in_lines_and_paragraphs(spark):
    mit = scan_licenses.__defaults__[0][3][1]
    wrapped = mit.replace(". ", ".\n").replace(", INCLUDING", ",\nINCLUDING")
    rows = [
        (1, "Some text.\nReleased under the MIT License.\nMore text."),
        (2, f"A title\n\n{wrapped.upper()}\n\nThe end"),
        (3, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."),
        (4, None),
        (5, "MIT license"),
        (6, "licence " * 20_000),
    ]
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, licenses string")
    found = {r["doc_id"]: {m["license"] for m in r["licenses"]} for r in scan_licenses(docs).collect()}
    assert found == {1: {"MIT"}, 2: {"MIT"}, 3: {"CC-BY-NC-4.0", "Apache-2.0"}, 4: set(), 5: set(), 6: set()}


def test_licences_of_several_paragraphs_are_found_inside_longer_texts(spark):
    mit, texts = LICENSE_TEXTS[3][1], dict(LICENSE_TEXTS)
    spaced = mit.replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE").replace(", ", ",\n")
    bsd = texts["BSD-3-Clause"].replace(". ", ".\n\n")
    other = "\n".join(f"Line {i} tells of item {i * i} and of the use of part {i + 7}." for i in range(60))
    parts = {1: spaced, 2: bsd, 3: texts["Apache-2.0"], 4: texts["GPL-3.0"], 5: ""}
    docs = spark.createDataFrame([(i, f"{other}\n\n{t}\n\n{other}") for i, t in parts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in scan_licenses(docs).collect()}
    assert [found[i][0]["license"] for i in range(1, 5)] == ["MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"] and found[5] == []
    assert found[1][0]["passage"] == spaced and found[1][0]["likeness"] == 1.0


def test_chat_texts_come_back_whole(spark):
    # Made-up turns; some hold the format's own control strings.
    rows = [
        (1, 0, "user", "Hi <|end|> <\\|turn|> \\"),
        (1, 1, "assistant", "<|content|><\\\\|x $1 \n"),
        (1, 2, "assistant", None),
        (2, None, None, "𝄞 é"),
        (2, 5, "assistant", "𝄞<|"),
        (3, 0, "tool", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_conversations(turns.withColumn("parts", text_parts("text")))
    found = {r["conv_id"]: r for r in out.select("conv_id", read_turns().alias("t"), F.array_join(learned_texts(), "").alias("l")).collect()}
    for conv, learned in ((1, "<|content|><\\\\|x $1 \n"), (2, "𝄞<|"), (3, "")):
        expected = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [(t["role"], t["text"]) for t in found[conv]["t"]] == expected
        assert found[conv]["l"] == learned


def test_media_parts_leave_ordered_placeholders(spark):
    part = "type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int"
    parts = [
        ("text", "See ", None, None, None, None, None),
        ("image", None, "a.png", 56, 29, None, None),
        ("audio", None, "b.wav", None, None, 2.5, None),
        ("text", "!", None, None, None, None, None),
        ("document", None, "c.pdf", None, None, None, None),
    ]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<struct<{part}>>")
    row = format_conversations(turns).first()
    assert row["text"] == (
        "<|turn|>user<|content|>See <|image|><|audio|>!<|document|><|end|><|turn|>assistant<|content|><|end|>"
    )
    assert [(a["uri"], a["tokens"]) for a in row["attachments"]] == [("a.png", 4), ("b.wav", 63), ("c.pdf", 1)]
    assert row["media_tokens"] == 68


def test_anchors_do_not_depend_on_their_surroundings(spark):
    passage = " ".join(f"w{i * i % 101}" for i in range(60))
    rows = [(1, passage), (2, f"other words stand before {passage} and after it " + "k" * 5), (3, None), (4, ""), (5, "ab"), (6, passage)]
    docs = spark.createDataFrame(rows, "i int, text string")
    found = {r["i"]: r for r in docs.select("i", fingerprint("text").alias("f"), anchors(F.coalesce("text", F.lit(""))).alias("a")).collect()}
    assert set(found[1]["f"].split()) <= set(found[2]["f"].split()) and found[1]["f"] == found[6]["f"]
    assert found[3]["f"] == found[4]["f"] == "" and len(found[5]["f"].split()) == 1
    shift = {a["hash"]: a["position"] for a in found[2]["a"]}
    assert len({shift[a["hash"]] - a["position"] for a in found[1]["a"]}) == 1
    pairs = spark.createDataFrame([("A B", "B A"), ("A", "B"), ("", ""), ("", "A"), ("A B C", "A")], "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1.0, 0.0, 1.0, 0.0, 0.5]


def signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def plain_anchors(text: str, k: int = 5) -> list[int]:
    """Starts of the runs of k units whose smallest hash is at an edge."""
    unspaced = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    units = regex.findall(rf"[{unspaced}]|[^\x20\x09-\x0D{unspaced}]{{1,4}}", text)
    hashes = [signed(xxhash.xxh64_intdigest(u.encode(), seed=42)) for u in units]
    if len(units) < k:
        return [0] if units else []
    return [i for i in range(len(units) - k + 1) if min(hashes[i : i + k]) in (hashes[i], hashes[i + k - 1])]


def test_anchors_match_a_plain_search(spark):
    chinese = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(144))
    texts = ["", " \n", "ab", "one two three four", "The quick brown fox jumps over the lazy dog. " * 9, chinese, "ที่นี่ยาว" * 9, "x" * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", anchors(F.col("text")).alias("a"))
    assert {r["i"]: [a["position"] for a in r["a"]] for r in rows.collect()} == {i: plain_anchors(t) for i, t in enumerate(texts)}


def test_length_and_script_do_not_change_anchors(spark):
    words = " ".join(f"w{i * i % 101}" for i in range(40))
    chinese = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(144))
    pairs = [(words[:130], words[:98]), (words[:60], f"before {words[:60]} after " + "other words " * 50), (chinese, chinese[:-1] + "x")]
    table = spark.createDataFrame(pairs, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    short, quoted, changed = table.select("*", likeness("a", "b").alias("like")).collect()
    assert short["like"] > 0.7 and changed["like"] > 0.8
    assert set(quoted["a"].split()) <= set(quoted["b"].split())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="<|\\\\a", max_size=4), min_size=1, max_size=5))
def test_text_parts_read_like_one_text(spark, pieces):
    # Made-up texts of the signs that control strings consist of.
    part = "type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int"
    parts = [("text", piece, None, None, None, None, None) for piece in pieces]
    image = ("image", None, "a", 1, 1, None, None)
    table = spark.createDataFrame([(parts,), ([parts[0], image, *parts[1:]],)], f"parts array<struct<{part}>>")
    turns = table.select(F.lit(1).alias("conv_id"), F.size("parts").alias("turn"), F.lit("assistant").alias("role"), "parts")
    plain, split = format_conversations(turns).select(read_turns().alias("t")).first()["t"]
    assert plain["text"] == "".join(pieces)
    assert split["text"] == pieces[0] + "<|image|>" + "".join(pieces[1:])
    assert table.limit(1).select(content_text(F.col("parts"))).count() == 1


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(turns.withColumn("parts", text_parts("text"))).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(docs).count() == 0 and docs.select(fingerprint("text")).count() == 0
