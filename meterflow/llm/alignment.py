"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Tokens that overlap belong together, and
the groups of such tokens are the smallest stretches that both tokenizers cover with whole
tokens. They are found by pointer jumping: every token points to the token that overlaps
it and reaches farthest to the right; following two pointers at once, again and again,
leads each token to the last one of its group, which names the group. Whole batches of
texts are treated at once.

Two tokens that end together are linked. How often an id pair is linked in the corpus tells
which ids of the two vocabularies correspond. One of the two tokens always ends with the
other, so there are at most as many pairs as the tokens of both vocabularies have endings,
however large the corpus is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm.packing import token_ids
from meterflow.llm.tables import stored

#: Characters of text that are aligned at a time, unless a single text is longer.
BLOCK_CHARS = 1 << 18

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = "doc_id string, " + "".join(f"{c} long, " for c in _COUNTS) + "groups_sha256 string, pairs array<long>"


class PieceIds:
    """Ids of texts by a sentence-piece model, which reads a text as if a space stood before it."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self.pieces = [self._bytes(i) for i in range(self._model.get_piece_size())]
        self.lengths = np.array([len(piece) for piece in self.pieces])

    def _bytes(self, token: int) -> bytes:
        piece = self._model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(token) else piece.replace("\u2581", " ").encode()

    def encode(self, text: str) -> np.ndarray | None:
        """The ids; None if their pieces do not have the bytes of the text and the space before it."""
        ids = self._model.encode(text)
        same = b"".join([self.pieces[i] for i in ids]) == b" " + text.encode()
        return np.array(ids, "<u4") if same else None


@lru_cache(maxsize=2)
def piece_ids(model: bytes) -> PieceIds:
    """The ids of a model, loaded once in a Python worker."""
    return PieceIds(model)


@lru_cache(maxsize=2)
def _token_lengths(ranks: str) -> np.ndarray:
    """The number of bytes of every token of a byte-level vocabulary, by id."""
    padded = [(line.split()[0], int(line.split()[1])) for line in ranks.splitlines() if line]
    lengths = np.zeros(max(rank for _, rank in padded) + 1, np.int64)
    for token, rank in padded:
        lengths[rank] = len(token) // 4 * 3 - token.count("=")
    return lengths


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the B token that ends the group of every A token and of every B token.

    ``ends_a`` and ``ends_b`` are the rising end offsets of two ways to cut the same bytes.
    """
    n_a = len(ends_a)
    # The token of the other side that holds a token's last byte reaches farthest. Where
    # two end together, the B token is last and points to itself.
    over_a = n_a + np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    over_b = np.where(ends_a[over_b] == ends_b, n_a + np.arange(len(ends_b)), over_b)
    pointer = np.concatenate([over_a, over_b])
    while not np.array_equal(farther := pointer[pointer], pointer):
        pointer = farther
    return pointer[:n_a] - n_a, pointer[n_a:] - n_a


@lru_cache(maxsize=2)
def _spelled(size_a: int, size_b: int) -> list[str]:
    """Ids as text with what follows them: A ids inside and at the end of their part of a
    group (2 * id and 2 * id + 1), then B ids likewise."""
    return [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for i in range(size) for mark in marks]


def align_texts(ids_a: list[np.ndarray], ids_b: list[np.ndarray], len_a: np.ndarray, len_b: np.ndarray) -> pd.DataFrame:
    """Align several texts at once, given the ids of both tokenizers for each.

    ``len_a`` and ``len_b`` are the bytes of every id. Every text has tokens, and both
    sides have the same bytes. ``pairs`` holds a text's links: A id times the size of B's
    vocabulary, plus B id.
    """
    n_a, n_b = np.array([len(ids) for ids in ids_a]), np.array([len(ids) for ids in ids_b])
    a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
    last_a, last_b = last_of_group(np.cumsum(len_a[a]), np.cumsum(len_b[b]))
    closes_a, closes_b = np.append(last_a[1:] != last_a[:-1], True), last_b == np.arange(len(b))
    pairs = a[closes_a] * len(len_b) + b[closes_b]
    closed = np.concatenate([[0], np.cumsum(closes_b)])[np.concatenate([[0], np.cumsum(n_b)])]

    # Written out group by group: the A tokens of a group, then its B tokens.
    order = np.argsort(np.concatenate([2 * last_a, 2 * last_b + 1]), kind="stable")
    words = np.concatenate([2 * a + closes_a, 2 * len(len_a) + 2 * b + closes_b])[order].tolist()
    spelled = _spelled(len(len_a), len(len_b))
    starts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    written = ["".join([spelled[i] for i in words[start:end]])[:-1] for start, end in zip(starts, starts[1:])]
    return pd.DataFrame(
        {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(closed),
            "n_links": np.diff(closed),  # no token is empty, so one pair of a group ends together
            "groups_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in written],
            "pairs": np.split(pairs, closed[1:-1]),
        }
    )


def _blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows with about ``BLOCK_CHARS`` characters of text together."""
    block = np.cumsum([len(text or "") for text in rows["text"]]) // BLOCK_CHARS
    for _, part in rows.groupby(block, sort=True):
        yield part


def aligned_documents(docs: DataFrame, ranks: str, model: bytes) -> DataFrame:
    """Both tokenizers' tokens of every document (doc_id, text), aligned.

    A is the byte-level vocabulary of ``ranks``, which reads a space and the text; B is the
    sentence-piece ``model``, which adds that space itself.
    """

    def align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, pieces = token_ids(ranks), piece_ids(model)
        for batch in batches:
            for rows in _blocks(batch):
                ids_b = [pieces.encode(text) if text else None for text in rows["text"]]
                usable = np.array([ids is not None for ids in ids_b], bool)
                if not usable.all():
                    without = pd.DataFrame({"doc_id": rows["doc_id"][~usable].array})
                    yield without.assign(**dict.fromkeys(_COUNTS, 0), groups_sha256="", pairs=[[]] * len(without))
                if usable.any():
                    ids_a = [np.frombuffer(tokens.ids(" " + text), "<u4") for text in rows["text"][usable]]
                    found = align_texts(
                        ids_a,
                        [ids for ids in ids_b if ids is not None],
                        _token_lengths(ranks),
                        pieces.lengths,
                    )
                    found.insert(0, "doc_id", rows["doc_id"][usable].array)
                    yield found

    # Identifiers are texts here: as numbers, large ones would be rounded beside a null.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(align, _ALIGNED)


def align_tokenizers(docs: DataFrame, ranks: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Columns: doc_id; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links`` (pairs of tokens
    that end together); ``n_best`` (links that are the most frequent ones of their B id in
    the corpus, ties included); ``count_sum`` (how often the links' id pairs are linked in
    the corpus, added up); ``groups_sha256`` (digest of the groups, written as
    ``a1,a2|b1;a3|b2,b3``).

    A text that is null or empty, or that a tokenizer does not give back byte for byte, has
    no tokens: its numbers are 0 and its digest is ''. Repeated rows count each time.
    """
    size_b = len(piece_ids(model).lengths)
    aligned = stored(aligned_documents(docs, ranks, model), "aligned-documents")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    table = counts.toPandas().sort_values("pair")  # bounded by the two vocabularies
    pair, count = table["pair"].to_numpy(), table["count"].to_numpy()
    best = count == table.groupby(pair % size_b)["count"].transform("max").to_numpy()

    def rate(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = [np.searchsorted(pair, links) for links in rows["pairs"]]
            yield rows.drop(columns="pairs").assign(
                n_best=[int(best[i].sum()) for i in at], count_sum=[int(count[i].sum()) for i in at]
            )

    schema = _ALIGNED.replace("pairs array<long>", "n_best long, count_sum long")
    columns = ("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")
    return aligned.mapInPandas(rate, schema).select(*columns).withColumn("doc_id", F.col("doc_id").cast("long"))
