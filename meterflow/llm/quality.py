"""Quality rules: text statistics, and lines that many documents of a host repeat.

Navigation, notices and other boilerplate show up as lines that many different
documents of one host share. Each normalised line is hashed and its distinct documents
are counted per host; lines above the limit are removed, and a document of which too
few words or too small a share remains is rejected. Exact copies of a text count as one document, and the first
document with a line keeps it: removing copies is the task of deduplication, and no
text disappears altogether.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import carried, given, row_key, stored

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Distinct documents of a host that may share a line.
MAX_LINE_DOCUMENTS = 20
#: Share of its words, in percent, that a document must keep.
MIN_LEFT_PERCENT = 20

_STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<long>, line_words array<int>"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs twice or more."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(words) - 2 + shift] |= again
    return int(covered.sum())


def line_hash(line: str) -> int:
    """A signed 64-bit hash of a line in lower case with single spaces."""
    return xxhash.xxh64_intdigest(" ".join(line.lower().split())) - (1 << 63)


def text_statistics(text: str | None) -> tuple:
    """The statistics of one text (see :func:`line_statistics`)."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        [line_hash(line) for line in lines],
        [len(line.encode().split()) for line in lines],
    )


def line_statistics(text: str | Column) -> Column:
    """Statistics of a text; a null text has no words.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines equal to
    an earlier one), n_repeat_words (words in repeated three-word windows), and for each
    line with a word its hash and number of words. Words are separated by ASCII white
    space.
    """

    @F.pandas_udf(_STATISTICS)
    def statistics(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in _STATISTICS.split(", ")]
        return pd.DataFrame([text_statistics(t) for t in texts], columns=names)

    return statistics(text)


def document_quality(
    docs: DataFrame,
    host: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
    min_left_percent: int = MIN_LEFT_PERCENT,
) -> DataFrame:
    """Statistics and verdict for every document.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column; rows with a null host
    form one host. Returns one row per input row: doc_id, the counts of
    :func:`line_statistics`, base_failed (fewer than 50 words, or over half of the words
    in repeated windows), removed_words (words in lines to take out), kept (not base_failed,
    and at least 50 words and ``min_left_percent`` of all are left), and row (a key of the row) with removed (hashes of the
    lines to take out). Equal rows get equal results, an empty table an empty one.
    """
    measured = stored(
        docs.select(
            "doc_id",
            row_key("doc_id", "text", host).alias("row"),
            F.col(host).alias("host"),
            F.xxhash64("text").alias("text_hash"),
            line_statistics("text").alias("s"),
        ).select("doc_id", "row", "host", "text_hash", "s.*"),
        "text-statistics",
    )
    lines = measured.select("row", "host", "text_hash", F.posexplode(F.arrays_zip("lines", "line_words")).alias("at", "l"))
    lines = lines.select("row", "host", "text_hash", "at", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    # One row per line and text first: it spreads a line that a third of all rows share.
    holders = lines.groupBy("host", "line", "text_hash").agg(F.min("row.id").alias("id"))
    common = (
        holders.groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("id", "text_hash")).alias("first"))
        .where(F.col("documents") > max_line_documents)
        .select(F.col("host").alias("_host"), F.col("line").alias("_line"), F.col("first.text_hash").alias("first_text"))
    )
    removed = (
        lines.join(common, (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")))
        .where("text_hash <> first_text")
        .dropDuplicates(["row", "at"])  # a repeated row has each line twice
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    left = F.col("n_words") - F.col("removed_words")
    enough = (left >= MIN_WORDS) & (100 * left >= min_left_percent * F.col("n_words"))
    return (
        measured.join(removed, "row", "left")
        .withColumns({"base_failed": base_failed, "removed_words": F.coalesce("removed_words", F.lit(0))})
        .withColumn("kept", ~F.col("base_failed") & enough)
    )


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the lines to remove and without the documents to reject.

    Keeps all columns; ``n_chars``, if there, is brought up to date where a text changed.
    A null text has no words and is rejected.
    """
    verdicts = document_quality(docs, host).where("kept").select("row", "removed").dropDuplicates(["row"])

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        found = []
        for text, hashes in zip(texts, removed):
            if hashes is not None:
                gone = set(hashes)
                text = "\n".join(line for line in text.split("\n") if line_hash(line) not in gone)
            found.append(text)
        return pd.Series(found, dtype=object)

    kept = docs.select(*carried(docs), "text", row_key("doc_id", "text", host).alias("row")).join(verdicts, "row")
    kept = kept.withColumn("left", without("text", "removed"))
    changed = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        length = F.length("left").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("removed").isNotNull(), length).otherwise(F.col("given n_chars"))
    return kept.select(*[changed[c].alias(c) if c in changed else same for c, same in zip(docs.columns, given(docs.columns))])
