"""Packing tokenised documents into fixed-length sequences, certified by lower bounds.

Documents are cut into pieces of at most ``capacity`` tokens. Full pieces fill a
sequence each. The others are dealt over partitions, and every partition packs its own
pieces by best-fit decreasing. A lower bound from dual-feasible functions says how many
sequences its pieces need at least: a partition that needs no more is done. Partitions
with a gap give up the pieces of their sequences with free space; those are exchanged,
dealt over fewer partitions and packed again, as long as that saves sequences.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Pieces that one task packs at a time, on average.
PIECES_PER_PARTITION = 20_000
MAX_ROUNDS = 6
#: Distinct words whose ids a task remembers.
KNOWN_WORDS = 300_000

#: How the byte-level vocabulary splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-pair encoding whose ranks, one ``base64 rank`` line each, are in ``ranks``."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens={})


class TokenIds(dict):
    """Ids of texts as little-endian 32-bit numbers, remembering those of words.

    A space before a word always begins a new token, so a text's ids are those of its
    words, each with the space before it.
    """

    _spaces = re.compile(r" \s")

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self._encode = encoding.encode_ordinary

    def ids(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
        stem = word.rstrip(",.")
        mark = word[len(stem) :]
        found = self[stem] + self.ids(mark) if mark and stem.isalpha() else self.ids(" " + word)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if self._spaces.search(text):
            return self.ids(text)
        first, *words = text.split(" ")
        return b"".join([self.ids(first), *map(self.__getitem__, words)])


@lru_cache(maxsize=2)
def token_ids(ranks: str) -> TokenIds:
    """The ids of an encoding, remembered across the tasks of a Python worker."""
    return TokenIds(load_encoding(ranks))


def piece_lengths(length: int, capacity: int) -> list[int]:
    """How a document of ``length`` tokens is cut: full pieces, the first one shorter if need be."""
    if length <= capacity:
        return [length]
    first = [length % capacity] if length % capacity else []
    return first + [capacity] * (length // capacity)


def token_pieces(
    docs: DataFrame, ranks: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, with_ids: bool = False
) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is the ids of its whole text (null: empty) and ``end_id``. ``start`` is
    the number of its ids before the piece; ``ids_crc32`` is a checksum of the piece's
    ids as little-endian unsigned 32-bit numbers, which ``with_ids`` adds as ``ids``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_ids(ranks).encode
        for rows in batches:
            found = []
            # Identifiers are texts here: as numbers, large ones would be rounded beside a null.
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = encode(text or "") + end
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + length)]
                    found.append((doc_id, piece, start, length, zlib.crc32(part), part)[: 5 + with_ids])
                    start += length
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pd.DataFrame(found, columns=names)

    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    The best of several dual-feasible functions, each of which never gives more than one
    for lengths that fit together: the share of the capacity; for each threshold, long
    pieces counting as whole sequences and short ones as nothing; and shares rounded to
    multiples of 1/k.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for least in range(1, capacity // 2 + 1):
        # Pieces longer than capacity - least stand alone; those shorter than least are left out.
        volume = int(count[least : capacity - least + 1] @ size[least : capacity - least + 1])
        best = max(best, int(count[capacity - least + 1 :].sum()) + -(-volume // capacity))
    for k in range(1, 33):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, (scaled // capacity) * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and each sequence's free space."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit n is set when a sequence has n tokens free
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            target = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            target, space = len(free), capacity
            free.append(capacity)
        sequence[item], offset[item] = target, capacity - space
        free[target] = space - size
        if space > size:
            by_space[space - size].append(target)
            spaces |= 1 << (space - size)
    return sequence, offset, np.array(free, np.int64)


def _pack_round(pieces: DataFrame, partitions: int, round_: int, capacity: int) -> DataFrame:
    """Pack each partition; ``open`` marks pieces in sequences with free space where the
    partition uses more sequences than its lower bound."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        gap = len(free) > sequences_needed(lengths, capacity)
        number = (round_ << 56) + (int(rows["part"].iloc[0]) << 28)
        return rows.assign(sequence_id=number + sequence, offset=offset, open=gap & (free[sequence] > 0))

    dealt = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), "piece", "ids_crc32", F.lit(round_)), F.lit(partitions))
    rows = pieces.withColumn("part", dealt)
    schema = f"{pieces.schema.simpleString()[7:-1].replace(':', ' ')}, part long, sequence_id long, offset long, open boolean"
    return rows.groupBy("part").applyInPandas(pack, schema).drop("part")


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_partition: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    Adds sequence_id (any number) and offset (the place in the sequence, gapless from 0)
    to doc_id, piece, start, length and ids_crc32. Repeated documents are packed once per
    row; an empty table gives an empty result.
    """
    pieces = pieces.withColumn("doc_id", F.col("doc_id").cast("string"))
    full = F.col("length") == capacity
    whole = pieces.where(full).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    open_pieces, packed, used = pieces.where(~full), [whole], None
    for round_ in range(MAX_ROUNDS):
        count = open_pieces.count()
        if not count:
            break
        partitions = ceil(count / pieces_per_partition)
        result = stored(_pack_round(open_pieces, partitions, round_, capacity), "packing-round")
        sequences = result.select("sequence_id").distinct().count()
        if used is not None and sequences >= used:
            break  # the exchange saved nothing: what the last round gave stays
        if used is not None:
            packed.pop()
        settled, loose = result.where(~F.col("open")).drop("open"), result.where("open").drop("open")
        packed += [settled, loose]
        used = loose.select("sequence_id").distinct().count()
        open_pieces = loose.drop("sequence_id", "offset")
        if partitions == 1:
            break
    out = packed[0]
    for part in packed[1:]:
        out = out.unionByName(part)
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack_documents(docs: DataFrame, ranks: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole documents (doc_id, text) and pack them (see :func:`pack_pieces`)."""
    return pack_pieces(stored(token_pieces(docs, ranks, capacity), "pieces"), capacity)


def sequence_tokens(packed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The token ids of every packed sequence: (sequence_id, ids as little-endian 32-bit numbers).

    ``pieces`` comes from :func:`token_pieces` with its ids; ``packed`` places them.
    """
    ids = pieces.select("doc_id", "piece", "ids_crc32", "ids").dropDuplicates(["doc_id", "piece", "ids_crc32"])
    placed = packed.select("doc_id", "piece", "ids_crc32", "sequence_id", "offset")
    rows = placed.join(ids, (placed["doc_id"].eqNullSafe(ids["doc_id"])) & (placed["piece"] == ids["piece"]) & (placed["ids_crc32"] == ids["ids_crc32"]))
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = F.unhex(F.concat_ws("", F.transform(ordered, lambda part: part["ids"])))
    return rows.groupBy("sequence_id").agg(joined.alias("ids"))
