"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document. Each part is turned into
text in order: text stays (with control strings escaped), an attachment becomes a
numbered placeholder, and its reference and the tokens that it expands to are recorded.
Turns are marked as ``<|im_start|>role``, line break, content, ``<|im_end|>``, line break.

A control string starts with ``<|``. Inside roles and content, ``<``, any number of backslashes
and ``|`` get one more backslash, so neither can end a turn, and taking one backslash
away restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: Tokens that one unit of an attachment expands to: an image tile, a second of sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}

PARTS = "array<struct<type:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message that is one piece of text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))).cast(PARTS)


def _visit(part: Column) -> Column:
    """Text of one part. A part of unknown type counts as text; a null part or text is empty."""
    placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
    return F.when(part["type"].isin(*UNIT_TOKENS), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Rows are ordered by turn (null first), then role and content; repeated rows are
    repeated turns. Null roles are empty, and a line break in a role becomes part of the
    content. Returns conv_id, pieces (array of text and loss; joined, their texts are
    the formatted conversation, and loss marks what an assistant says), attachments
    (array of type, ref, tokens, in placeholder order) and attachment_tokens. The output
    of a conversation is one string, so a conversation must fit into memory.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: p.isNotNull())
    attached = F.transform(F.filter(parts, lambda p: p["type"].isin(*UNIT_TOKENS)), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"),
        (F.coalesce(p["units"], F.lit(1)) * _unit_tokens(p["type"])).cast("long").alias("tokens")))
    turns = messages.select("conv_id", "turn", escape(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias("role"),
                            F.array_join(F.transform(parts, _visit), "").alias("content"), attached.alias("attached"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attached"))).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["content"].alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return chats.select("conv_id", pieces.alias("pieces"), F.flatten(F.col("turns.attached")).alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def _unit_tokens(kind: Column) -> Column:
    found = F.lit(0)
    for name, tokens in UNIT_TOKENS.items():
        found = F.when(kind == name, tokens).otherwise(found)
    return found


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text and its loss mask alone."""
    said = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    whole = chats.select("*", F.array_join("pieces.text", "").alias("formatted"), said.alias("said"))
    turns = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda t: t != "")
    content = F.transform(turns, lambda t: F.concat(unescape(F.substr(t, F.lit(len(START) + 1))), F.lit("\n")))
    return whole.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(content, ""), 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens")
