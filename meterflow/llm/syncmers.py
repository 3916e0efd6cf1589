"""Document fingerprints from closed syncmers.

A text is read as a sequence of small units: words cut every four characters, and single
characters in scripts that put no spaces between words. A run of ``k`` units is an anchor
when the smallest hash among its units is that of its first or its last one. Whether a run
is an anchor depends on nothing outside it, so a passage keeps its anchors wherever it
stands, in a text of any length, and documents that share passages share anchors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.llm.tables import bind

RUN_UNITS = 5
#: Scripts written without spaces between words.
UNSPACED = "".join(f"\\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
UNIT = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]{{1,4}}"


def anchors(text: Column, run_units: int = RUN_UNITS) -> Column:
    """The anchors of a text in order: array<struct<position, hash>>.

    ``position`` counts units from 0. A text with fewer than ``run_units`` units has one
    anchor, its whole sequence; without a unit there is none.
    """

    def runs(hashes: Column) -> Column:
        run = lambda start: [F.get(hashes, start + i) for i in range(run_units)]

        def closed(start: Column) -> Column:
            first, *inner, last = run(start)
            return F.least(first, last) <= F.least(*inner)

        starts = F.filter(F.sequence(F.lit(0), F.size(hashes) - run_units), closed)
        found = F.transform(starts, lambda i: F.struct(i.alias("position"), F.xxhash64(*run(i)).alias("hash")))
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(F.array_join(hashes.cast("array<string>"), " ")).alias("hash")))
        few = F.when(F.size(hashes) == 0, F.slice(whole, 1, 0)).otherwise(whole)
        return F.when(F.size(hashes) < run_units, few).otherwise(found)

    units = F.regexp_extract_all(text, F.lit(UNIT), F.lit(0))
    return bind(F.transform(units, lambda unit: F.xxhash64(unit)), runs)


def fingerprint(text: str | Column, run_units: int = RUN_UNITS) -> Column:
    """The text's anchors in order, 8 hexadecimal digits each, separated by spaces.

    A null text is read as an empty one, whose fingerprint is empty. Equal texts have
    equal fingerprints.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    digits = F.transform(anchors(text, run_units), lambda a: F.lpad(F.hex(F.shiftrightunsigned(a["hash"], 32)), 8, "0"))
    return F.array_join(digits, " ")


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the Dice coefficient of their distinct anchors.

    Two empty fingerprints are alike, an empty and another one are not.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    distinct = lambda x: F.array_distinct(F.filter(F.split(x, " "), lambda anchor: anchor != ""))

    def dice(pair: Column) -> Column:
        both = F.size(pair[0]) + F.size(pair[1])
        return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(pair[0], pair[1])) / both)

    return F.when(a == b, 1.0).otherwise(bind(F.array(distinct(a), distinct(b)), dice))
