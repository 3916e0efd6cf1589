"""Chat formatting: typed content parts become one training text per conversation.

A turn's content is a list of typed parts. Text is written out; an image, audio or
document part leaves an ordered placeholder, and its reference and the number of tokens
it expands to are recorded beside the text. Control strings begin with ``<|``; where a
text itself says so, a backslash is put between the two characters, and taken out again
on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Tokens that media parts expand to: per image tile (of so many pixels a side), second and page.
TILE_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1024

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    """Text in which no control string begins."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: str) -> Column:
    """A plain text column as a list of one text part."""
    media = [F.lit(None).alias(name) for name in ("uri", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *media)).cast(f"array<{PART}>")


def content_text(parts: Column) -> Column:
    """What a list of parts leaves in the text; a part of an unknown type counts as text.

    Neighbouring text parts are put together before they are escaped, since a control
    string may begin in one and end in the next.
    """

    def visit(state: Column, part: Column) -> Column:
        placeholder = F.coalesce(*[F.when(part["type"] == kind, F.lit(p)) for kind, p in PLACEHOLDERS.items()])
        media = placeholder.isNotNull()
        return F.struct(
            F.when(media, F.concat(state["written"], escape(state["open"]), placeholder)).otherwise(state["written"]).alias("written"),
            F.when(media, F.lit("")).otherwise(F.concat(state["open"], F.coalesce(part["text"], F.lit("")))).alias("open"),
        )

    nothing = F.struct(F.lit("").alias("written"), F.lit("").alias("open"))
    return F.aggregate(parts, nothing, visit, lambda state: F.concat(state["written"], escape(state["open"])))


def part_tokens(part: Column) -> Column:
    """The tokens that a media part expands to; unknown sizes count as the least, one."""
    tiles = F.ceil(part["width"] / TILE_PIXELS) * F.ceil(part["height"] / TILE_PIXELS)
    tokens = (
        F.when(part["type"] == "image", tiles)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"] * TOKENS_PER_PAGE)
    )
    return F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``turns`` has conv_id, turn, role and parts (a list of typed parts); other columns
    are ignored. Turns are ordered by ``turn``, null first, equal ones by role and
    content; repeated rows stay. A null role or text is written as an empty one.

    Returns conv_id, text, turns (for each turn its characters in the text, and where in
    the turn the content to learn starts and how long it is, 0 for other roles),
    attachments (type, uri and tokens in the order of the placeholders) and media_tokens.
    The formatting is done row by row; only finished turns are brought together, since a
    conversation is one training text.
    """
    parts = F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)"))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(CONTENT))
    media = F.filter(parts, lambda part: part["type"].isin(list(PLACEHOLDERS)))
    attachments = F.transform(
        media, lambda part: F.struct(part["type"].alias("type"), part["uri"].alias("uri"), part_tokens(part).alias("tokens"))
    )
    learned = F.coalesce(F.col("role") == learned_role, F.lit(False))
    written = turns.select(
        "conv_id",
        "turn",
        "role",
        head.alias("head"),
        content_text(parts).alias("content"),
        attachments.alias("attachments"),
        learned.alias("learned"),
    )
    one = F.struct("turn", "role", "content", "head", "learned", "attachments")
    together = written.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("rows"))
    whole = lambda t: F.concat(t["head"], t["content"], F.lit(END))
    spans = lambda t: F.struct(
        (F.length(t["head"]) + F.length(t["content"]) + len(END)).alias("chars"),
        F.length(t["head"]).alias("start"),
        F.when(t["learned"], F.length(t["content"])).otherwise(0).alias("length"),
    )
    return together.select(
        "conv_id",
        F.array_join(F.transform("rows", whole), "").alias("text"),
        F.transform("rows", spans).alias("turns"),
        F.flatten(F.transform("rows", lambda t: t["attachments"])).alias("attachments"),
    ).withColumn("media_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(text: str = "text") -> Column:
    """The turns of a formatted text: array<struct<role, text>>, unescaped; placeholders stay."""
    pieces = F.split(F.col(text), r"<\|end\|>")
    fields = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda turn: F.split(turn, r"<\|content\|>"))
    return F.transform(
        fields,
        lambda f: F.struct(unescape(F.substring(f[0], F.lit(len(TURN) + 1), F.length(f[0]))).alias("role"), unescape(f[1]).alias("text")),
    )


def learned_texts(text: str = "text", turns: str = "turns") -> Column:
    """The unescaped text under the loss mask, one element for each turn that has some."""
    pieces = F.split(F.col(text), r"<\|end\|>")
    whole = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    masked = F.zip_with(whole, F.col(turns), lambda turn, span: F.substring(turn, span["start"] + 1, span["length"]))
    return F.transform(F.filter(masked, lambda piece: piece != ""), unescape)
