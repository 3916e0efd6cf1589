"""Near-duplicate documents by SimHash, searched in a Gray-order hierarchical index.

A document's fingerprint has 64 bits; documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form components.

The index over the distinct fingerprints has two parts. Its upper nodes are shared bit
patterns: the bits are split into ``max_bits + 1`` blocks, and two fingerprints within
the distance agree on at least one block, so only fingerprints under a common pattern
are compared. A pattern that very many fingerprints share is split again by its free
bits in the same way. Below each pattern the fingerprints lie in Gray-code order, where
neighbours differ in few bits; runs of them are factored into nodes that hold the bits
common to the whole run. A search adds up the differences on the way down and leaves a
whole run as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meterflow.llm.components import connected_components
from meterflow.llm.tables import carried, given, row_key, stored, whole_groups

BITS = 64
#: Fingerprints under one pattern before it is split again by its free bits.
PATTERN_LIMIT = 1 << 18
#: Times a pattern may be split. For three bits, at most 2**20 fingerprints can then share one.
PATTERN_SPLITS = 3
#: Children of an index node, and searches or comparisons held in memory at once.
FANOUT, SEARCH_BLOCK, FRONTIER = 16, 4096, 1 << 20


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a text, 0 when it has no word.

    Words are split at ASCII white space after lower-casing A-Z. Each run of
    ``shingle_words`` words (or the whole text when it has fewer) is hashed with XXH64;
    a bit is set when it is set in over half of the hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s : e - 1], seed) for s, e in zip(starts, ends[size - 1 :])),
        np.uint64,
        len(words) - size + 1,
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a signed long (see :func:`text_fingerprint`)."""

    @F.pandas_udf(LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprint(text)


def gray_rank(code: Column) -> Column:
    """The place of a 64-bit code in Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _block_masks(taken: int, blocks: int) -> list[int]:
    """``taken`` with each of ``blocks`` equal shares of its free bits added."""
    free = [b for b in range(BITS) if not taken >> b & 1]
    shares = [free[len(free) * i // blocks : len(free) * (i + 1) // blocks] for i in range(blocks)]
    return [taken | sum(1 << b for b in share) for share in shares]


def shared_patterns(codes: DataFrame, max_bits: int, limit: int = PATTERN_LIMIT) -> DataFrame:
    """Every code under each of its patterns: (mask, pattern, code).

    Two codes within ``max_bits`` bits share at least one (mask, pattern). Patterns that
    more than ``limit`` codes share are replaced by narrower ones.
    """
    masks = {0: _block_masks(0, max_bits + 1)}
    rows = codes.select(F.explode(F.array(*[F.lit(_signed(m)) for m in masks[0]])).alias("mask"), "code")
    rows = rows.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
    settled = []
    for _ in range(PATTERN_SPLITS):
        large = stored(rows.groupBy("mask", "pattern").count().where(F.col("count") > limit), "patterns").drop("count")
        if large.isEmpty():
            break
        masks = {m: _block_masks(m, max_bits + 1) for narrower in masks.values() for m in narrower}
        narrow = F.create_map(
            *[x for m, some in masks.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(s)) for s in some]))]
        )
        settled.append(rows.join(large, ["mask", "pattern"], "left_anti"))
        rows = rows.join(large, ["mask", "pattern"], "left_semi")
        rows = rows.select(F.explode(narrow[F.col("mask")]).alias("mask"), "code")
        rows = rows.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
    for part in settled:
        rows = rows.unionByName(part)
    return rows


class GrayIndex:
    """A static tree over codes that are grouped and, in each group, in Gray order.

    Level 0 holds the codes. Each node above covers up to ``FANOUT`` neighbours of one
    group and keeps the bits on which they all agree; every group ends in one root.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        every = np.full(len(codes), np.uint64(0xFFFFFFFFFFFFFFFF))
        self.levels = [(codes, every, np.arange(len(codes) + 1))]
        _, self.root_of = np.unique(groups, return_inverse=True)
        owners = self.root_of
        while len(owners) > 1 and (owners[1:] == owners[:-1]).any():
            values, masks, _ = self.levels[-1]
            begins = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            place = np.arange(len(owners)) - np.repeat(begins, np.diff(np.r_[begins, len(owners)]))
            first = np.flatnonzero(place % FANOUT == 0)
            head = np.repeat(values[first], np.diff(np.r_[first, len(owners)]))
            common = np.bitwise_and.reduceat(~(values ^ head) & masks, first)
            self.levels.append((values[first], common, np.r_[first, len(owners)]))
            owners = owners[first]

    def classes(self, max_bits: int) -> np.ndarray:
        """For each code, the first position of its class of codes linked in its group."""
        n = len(self.codes)
        near = np.zeros(n, bool)
        if n > 1:
            same = self.root_of[1:] == self.root_of[:-1]
            near[1:] = same & (np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= max_bits)
        self.label = np.maximum.accumulate(np.where(near, 0, np.arange(n)))
        for at in range(0, n, SEARCH_BLOCK):
            self._note_uniform()
            query = np.arange(at, min(n, at + SEARCH_BLOCK))
            self._descend(len(self.levels) - 1, query, self.root_of[query], None, max_bits)
        return self.label

    def _note_uniform(self) -> None:
        """For each node, the class that all its codes are in, or -1."""
        low = high = self.label
        self.uniform = [self.label]
        for _, _, bounds in self.levels[1:]:
            low, high = np.minimum.reduceat(low, bounds[:-1]), np.maximum.reduceat(high, bounds[:-1])
            self.uniform.append(np.where(low == high, low, -1))

    def _descend(self, level: int, query: np.ndarray, node: np.ndarray, above, max_bits: int) -> None:
        """Compare each query with its node; ``above`` has the bits and differences so far."""
        if len(query) > FRONTIER:
            for part in np.array_split(np.arange(len(query)), len(query) // FRONTIER + 1):
                self._descend(level, query[part], node[part], above and (above[0][part], above[1][part]), max_bits)
            return
        values, masks, bounds = self.levels[level]
        seen, differ = above or (np.zeros(len(query), np.uint64), np.zeros(len(query), np.uint8))
        fresh = masks[node] & ~seen
        differ = differ + np.bitwise_count((self.codes[query] ^ values[node]) & fresh)
        keep = (differ <= max_bits) & (self.uniform[level][node] != self.label[query])
        query, node, differ = query[keep], node[keep], differ[keep]
        if not len(query):
            return
        if level == 0:
            self._merge(query, node)
            return
        counts = bounds[node + 1] - bounds[node]
        rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        children = np.repeat(bounds[node], counts) + rank
        repeat = lambda x: np.repeat(x, counts)
        self._descend(level - 1, repeat(query), children, (repeat(masks[node]), repeat(differ)), max_bits)

    def _merge(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the classes of linked positions, each under its smaller label."""
        n = len(self.label)
        low, high = np.minimum(self.label[a], self.label[b]), np.maximum(self.label[a], self.label[b])
        pairs = np.unique(low[low != high] * n + high[low != high])
        target: dict[int, int] = {}

        def end(x: int) -> int:
            while x in target:
                target[x] = x = target.get(target[x], target[x])
            return x

        for pair in pairs.tolist():
            x, y = sorted((end(pair // n), end(pair % n)))
            if x != y:
                target[y] = x
        if target:
            moved = np.arange(n)
            moved[list(target)] = [end(x) for x in target]
            self.label = moved[self.label]


def linked_codes(codes: DataFrame, max_bits: int, limit: int = PATTERN_LIMIT) -> DataFrame:
    """Links (a, b) that join all codes within ``max_bits`` bits of each other.

    ``codes`` has one distinct long column ``code``. Under each pattern the links form a
    star around one code of every class, so there are fewer links than rows, however
    many codes are near each other; components are the same as with all pairs.
    """

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["mask", "pattern"]):
            found = rows["code"].to_numpy()
            group = np.r_[True, (np.diff(rows["mask"]) != 0) | (np.diff(rows["pattern"]) != 0)].cumsum()
            label = GrayIndex(found.view(np.uint64), group).classes(max_bits)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pd.DataFrame({"a": found[label[linked]], "b": found[linked]})

    rows = shared_patterns(codes, max_bits, limit)
    ordered = rows.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", gray_rank(F.col("code")))
    return ordered.select("mask", "pattern", "code").mapInPandas(search, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, pattern_limit: int = PATTERN_LIMIT
) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id of the group, the document's own when it stands alone; null only if the whole
    group has null identifiers), row (a key of the row, see
    :func:`~meterflow.llm.tables.row_key`) and keeper (the row key of the group's one
    document to keep). Null and empty texts have fingerprint zero and are linked like
    any other. An empty table gives an empty result.
    """
    prints = stored(
        docs.select("doc_id", row_key("doc_id", "text").alias("row"), simhash("text", shingle_words).alias("code")),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    codes = stored(prints.groupBy("code").agg(first.alias("first")), "fingerprint-codes")
    roots = stored(connected_components(linked_codes(codes.select("code"), max_bits, pattern_limit)), "near-groups")
    grouped = codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "code"))
    firsts = grouped.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("first").alias("first"))
    member = grouped.select("code", "root").join(firsts, "root").select("code", "first")
    return prints.join(member, "code").select(
        "doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "row",
        F.col("first.row").alias("keeper"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the smallest doc_id.

    Keeps all columns. Of repeated rows one stays; a null doc_id counts as the largest.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    keepers = groups.where(F.col("row") == F.col("keeper")).select("row").distinct()
    keyed = docs.select(*carried(docs), row_key("doc_id", "text").alias("row"))
    return keyed.join(keepers, "row", "left_semi").dropDuplicates(["row"]).select(*given(docs.columns))
