"""Conversations as training text with a loss mask.

A turn's content is a list of typed parts. Text parts are escaped and written as they
are. An image, audio clip or document becomes a placeholder in its place, and its
reference and the number of tokens that it expands to are listed beside the text.

Layout: ``<|im_start|>ROLE`` line end ``CONTENT<|im_end|>`` line end, for each turn.
In contents a backslash is doubled and ``<|`` becomes ``<\\|``; in roles a line end also
becomes ``\\n``. So no text can imitate a mark, and reading gives back every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Mark of an attachment: its kind follows, then its place in the conversation's list.
ATTACHED = "<|attached|>"
PART = "struct<type:string,text:string,reference:string,units:bigint>"
#: Tokens for each unit of an attachment: image tiles, seconds of audio, pages of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    """Text that holds no mark; ``unescape`` gives back the original."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``: doubled backslashes are cut out first, so the rest are marks."""
    return F.array_join(F.transform(F.split(text, r"\\\\"), lambda p: F.replace(p, F.lit("<\\|"), F.lit("<|"))), "\\")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    return F.array_join(F.transform(F.split(role, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("<\\|"), F.lit("<|"))), "\\")


def is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def written(part: Column) -> Column:
    """A part as it stands in the training text."""
    return F.when(is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit(ATTACHED), escape(part["type"]), F.lit("\n")))


def read_text(content: Column) -> Column:
    """Text of a content without its attachments' marks."""
    return unescape(F.regexp_replace(content, r"<\|attached\|>[^\n]*\n", ""))


def text_part(text: Column) -> Column:
    """Content of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("bigint").alias("units")))


def format_chats(turns: DataFrame, trained_role: str = "assistant", tokens_per_unit: dict[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row for each conversation: its training text, loss mask and attachments.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART``); other
    columns are ignored. Turns are in order of ``turn`` (null first), then role and text; repeated
    rows are turns of their own. Null roles and texts are empty, null parts are no content, and
    rows with a null ``conv_id`` are one conversation. A part of an unknown type counts 0 tokens.

    Columns: ``conv_id``, ``formatted``, ``loss_spans`` (start and length, in characters of
    ``formatted``, of each text of ``trained_role``) and ``attachments`` (kind, reference, tokens,
    in the order of their marks). A conversation is one text and so one row.
    """
    per_unit = F.create_map(*(F.lit(x) for pair in tokens_per_unit.items() for x in pair))
    parts = F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)"))
    content = F.array_join(F.transform(parts, written), "")
    attached = F.transform(
        F.filter(parts, lambda p: ~is_text(p)),
        lambda p: F.struct(p["type"].alias("kind"), p["reference"].alias("reference"), (F.coalesce(per_unit[p["type"]], F.lit(0)) * F.coalesce(p["units"], F.lit(1))).cast("long").alias("tokens")),
    )
    rendered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"), attached.alias("attached"))
    rendered = rendered.withColumn("head", F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")))
    size = F.char_length("head") + F.char_length("content") + len(END) + 1
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "content", F.to_json("attached"))
    placed = rendered.withColumn("start", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size)
    turn = F.struct("start", "role", "head", "content", "attached")
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END + "\n"))), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["role"] == trained_role),
            lambda t: F.struct((t["start"] + F.char_length(t["head"])).alias("start"), F.char_length(t["content"]).cast("long").alias("length")),
        ).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Read ``format_chats`` output back: adds ``turns`` (role and text of each turn, in order)
    and ``loss_texts`` (the texts under the loss mask). Attachments leave no text."""
    pieces = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda p, i: i > 0)
    return chats.select(
        "*",
        F.transform(
            pieces,
            lambda p: F.struct(
                unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
                read_text(F.substring_index(F.substr(p, F.instr(p, "\n") + 1), END, 1)).alias("text"),
            ),
        ).alias("turns"),
        F.transform("loss_spans", lambda s: read_text(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))).alias("loss_texts"),
    )
