"""Licence scans: passages compared with licence texts by their shared word pairs.

A passage is a line, a paragraph of several lines, a run of neighbouring lines, or the
whole text. Passage and licence text are normalised, and their likeness is the Dice
coefficient of their distinct word bigrams. Two sets whose sizes differ too much cannot
be alike enough, so a passage is compared only with licence texts of about its size, and
runs are searched only in texts that hold enough of a licence's bigrams anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.license_texts import LICENSE_TEXTS
from meterflow.llm.tables import bind

MIN_LIKENESS = 0.8
_NOT_WORDS = "[^a-z0-9]+"


def template_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a licence text, as :func:`word_bigrams` gives them."""
    words = re.sub(_NOT_WORDS, " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def word_bigrams(words: Column) -> Column:
    """The distinct neighbouring pairs of a list of words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def normalised_words(text: Column) -> Column:
    """The lower-cased words of a text."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), _NOT_WORDS, " "), " "), lambda w: w != "")


def placed_bigrams(lines: Column) -> Column:
    """Every word bigram of a text in order, with the lines of its two words.

    ``before`` is the place of the same bigram's previous occurrence or -1; ``opens`` and
    ``closes`` tell whether a line starts with the first word or ends with the second.
    """
    words = F.flatten(
        F.transform(lines, lambda line, i: F.transform(normalised_words(line), lambda w: F.struct(w.alias("word"), i.alias("line"))))
    )

    def pairs(w: Column) -> Column:
        return F.transform(
            F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
            lambda second, i: F.struct(
                F.concat(w[i]["word"], F.lit(" "), second["word"]).alias("pair"),
                i.alias("at"),
                w[i]["line"].alias("first"),
                second["line"].alias("last"),
                ((i == 0) | (F.get(w, i - 1)["line"] != w[i]["line"])).alias("opens"),
                F.coalesce(F.get(w, i + 2)["line"] != second["line"], F.lit(True)).alias("closes"),
            ),
        )

    def with_before(s: Column) -> Column:
        same = lambda x, i: F.get(s, i - 1)["pair"] == x["pair"]
        return F.transform(
            s,
            lambda x, i: F.struct(
                x["at"].alias("at"),
                F.when(same(x, i), F.get(s, i - 1)["at"]).otherwise(-1).alias("before"),
                *[x[name].alias(name) for name in ("pair", "first", "last", "opens", "closes")],
            ),
        )

    return F.sort_array(bind(F.sort_array(bind(words, pairs)), with_before))


def likest_run(placed: Column, template: Column) -> Column:
    """The run of whole lines likest to a licence text: struct<likeness, first, last>.

    Runs are as long as the bound on likeness allows for the licence text's length.
    """

    def extend(start: Column) -> Callable[[Column, Column], Column]:
        def step(run: Column, x: Column) -> Column:
            new = (x["before"] < start["at"]).cast("int")
            size, shared = run["size"] + new, run["shared"] + new * x["known"]
            likeness = 2.0 * shared / (template["size"] + size)
            better = x["closes"] & (likeness > run["likeness"])
            return F.struct(
                size.alias("size"),
                shared.alias("shared"),
                F.when(better, likeness).otherwise(run["likeness"]).alias("likeness"),
                F.when(better, x["last"]).otherwise(run["last"]).alias("last"),
            )

        return step

    def search(marked: Column) -> Column:
        ahead = lambda start: F.slice(marked, start["at"] + 1, template["longest"])
        enough = lambda start: F.size(F.filter(ahead(start), lambda x: x["known"] == 1)) >= template["least"]
        nothing = F.struct(F.lit(0).alias("size"), F.lit(0).alias("shared"), F.lit(0.0).alias("likeness"), F.lit(-1).alias("last"))
        runs = F.transform(
            F.filter(marked, lambda x: x["opens"] & enough(x)),
            lambda start: F.aggregate(
                ahead(start),
                nothing,
                extend(start),
                lambda run: F.struct(run["likeness"].alias("likeness"), start["first"].alias("first"), run["last"].alias("last")),
            ),
        )
        return F.array_max(runs)

    known = lambda x: F.array_contains(template["pairs"], x["pair"]).cast("int").alias("known")
    kept = ("at", "before", "first", "last", "opens", "closes")
    return bind(F.transform(placed, lambda x: F.struct(*[x[name].alias(name) for name in kept], known(x))), search)


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = LICENSE_TEXTS, min_likeness: float = MIN_LIKENESS
) -> DataFrame:
    """The licences that each document states.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id and licenses, an array of (license, likeness, passage) with the best
    passage of each licence named, likest first. It is empty for null and empty texts and
    where nothing is alike enough. Every row is scanned on its own, without a shuffle.
    """
    known = []
    for name, text in templates:
        pairs = template_bigrams(text)
        known.append(
            F.struct(
                F.lit(name).alias("license"),
                F.split(F.lit("|".join(pairs)), r"\|").alias("pairs"),
                F.lit(len(pairs)).alias("size"),
                # 2 * min(a, b) / (a + b) bounds the coefficient, so a lies between these.
                F.lit(ceil(len(pairs) * min_likeness / (2 - min_likeness) - 1e-9)).alias("least"),
                F.lit(floor(len(pairs) * (2 - min_likeness) / min_likeness + 1e-9)).alias("most"),
                F.lit(ceil(len(re.findall("[a-z0-9]+", text.lower())) * (2 - min_likeness) / min_likeness)).alias("longest"),
            )
        )
    any_pair = sorted({pair for _, text in templates for pair in template_bigrams(text)})

    def compare(passage: Column, pairs: Column) -> Column:
        near = F.filter(F.array(*known), lambda t: F.size(pairs).between(t["least"], t["most"]))
        return F.transform(
            near,
            lambda t: F.struct(
                (2.0 * F.size(F.array_intersect(t["pairs"], pairs)) / (t["size"] + F.size(pairs))).alias("likeness"),
                t["license"].alias("license"),
                passage.alias("passage"),
            ),
        )

    def scan(passage: Column) -> Column:
        found = bind(normalised_words(passage), lambda w: bind(word_bigrams(w), lambda pairs: compare(passage, pairs)))
        return F.filter(found, lambda m: m["likeness"] >= min_likeness)

    def passages(text: Column) -> Column:
        lines, paragraphs = F.split(text, "\n"), F.split(text, r"\n\s*\n")
        return F.array_distinct(F.concat(lines, paragraphs, F.array(text)))

    def with_runs(text: Column, found: Column) -> Column:
        """``found`` and the likest runs of lines, for licences not yet found word for word."""

        def possible(pairs: Column) -> Column:
            exact = lambda t: F.exists(found, lambda m: (m["license"] == t["license"]) & (m["likeness"] == 1))
            held = lambda t: F.size(F.array_intersect(pairs, t["pairs"])) >= t["least"]
            return F.filter(F.array(*known), lambda t: (F.size(pairs) >= t["least"]) & held(t) & ~exact(t))

        def search(near: Column) -> Column:
            lines = F.split(text, "\n")

            def passage(t: Column, run: Column) -> Column:
                part = F.array_join(F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1), "\n")
                return F.struct(run["likeness"].alias("likeness"), t["license"].alias("license"), part.alias("passage"))

            def runs(placed: Column) -> Column:
                likest = F.transform(near, lambda t: F.struct(t.alias("t"), likest_run(placed, t).alias("run")))
                alike = F.filter(likest, lambda x: x["run"]["likeness"] >= min_likeness)
                return F.transform(alike, lambda x: passage(x["t"], x["run"]))

            return F.when(F.size(near) > 0, F.concat(found, bind(placed_bigrams(lines), runs))).otherwise(found)

        held = bind(normalised_words(text), lambda w: F.filter(word_bigrams(w), lambda pair: pair.isin(any_pair)))
        return bind(bind(held, possible), search)

    def best(found: Column) -> Column:
        """The likest passage of each licence."""
        first = F.filter(
            found,
            lambda m: ~F.exists(found, lambda o: (o["license"] == m["license"]) & (o > m)),
        )
        return F.reverse(F.array_sort(F.array_distinct(first)))

    text = F.coalesce("text", F.lit(""))
    found = bind(F.flatten(F.transform(passages(text), scan)), lambda found: with_runs(text, found))
    shown = F.transform(bind(found, best), lambda m: F.struct(*[m[name].alias(name) for name in ("license", "likeness", "passage")]))
    return docs.select("doc_id", shown.alias("licenses"))
