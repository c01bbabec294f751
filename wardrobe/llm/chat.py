"""Chat formatting of conversations with typed content parts, in Spark expressions only.

A turn has a role and a list of parts: text, image, audio or document. A visitor flattens
the parts in order: text is kept with its control strings escaped, any other part leaves a
placeholder such as ``<|image|>``, and is recorded as an attachment with its reference and
the number of tokens it expands to. Turns are written as

    <|im_start|>role<|im_sep|>content<|im_end|>

Every control string starts with ``<|``. Escaping puts one backslash more between such a
pair of characters, and unescaping takes one away, so texts that quote control strings come
back exactly and cannot end a turn.

Rows of a conversation are ordered by turn, then role, then parts, nulls first; repeated
rows stay repeated turns. A null role, text or part list is empty; a part of a null or
unknown type is text. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ATTACHED = ("image", "audio", "document")
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """One backslash more between every ``<`` and ``|`` that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A part list that holds one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")))


def _content(parts: Column) -> Column:
    """The parts in order: text, and a placeholder for any other part.

    Text parts that follow each other are escaped as one, since a control string could also
    arise where two of them meet.
    """
    def visit(state: Column, part: Column) -> Column:
        is_text = ~F.coalesce(part["type"].isin(*ATTACHED), F.lit(False))
        held = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        return F.struct(
            F.when(is_text, state["done"]).otherwise(
                F.concat(state["done"], escape(state["text"]), held)).alias("done"),
            F.when(is_text, F.concat(state["text"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda s: F.concat(s["done"], escape(s["text"])))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    ``segments`` holds the output in order as (text, trained) pieces: the loss mask is true
    for the content of assistant turns alone. ``formatted`` is the pieces joined.
    ``attachments`` lists (turn, type, ref, tokens) in the order of their placeholders, and
    ``attachment_tokens`` is what they expand to.
    """
    rows = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    parts = lambda t: F.coalesce(t["parts"], F.array().cast(turns.schema["parts"].dataType))
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))

    def pieces(t: Column) -> Column:
        role = F.coalesce(t["role"], F.lit(""))
        return F.array(
            piece(F.concat(F.lit(START), escape(role), F.lit(SEP)), F.lit(False)),
            piece(_content(parts(t)), role == TRAINED_ROLE),
            piece(F.lit(END), F.lit(False)))

    attached = lambda t: F.transform(
        F.filter(parts(t), lambda p: p["type"].isin(*ATTACHED)),
        lambda p: F.struct(t["turn"].alias("turn"), p["type"].alias("type"), p["ref"].alias("ref"),
                           F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))
    flat = rows.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"),
                       F.flatten(F.transform("turns", attached)).alias("attachments"))
    total = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    return flat.select("*", F.array_join("segments.text", "").alias("formatted"),
                       total.alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    chunks = F.split(formatted, r"<\|im_end\|>")
    halves = lambda c: F.split(c, r"<\|im_sep\|>")
    return F.transform(F.slice(chunks, 1, F.size(chunks) - 1), lambda c: F.struct(
        unescape(F.substring(halves(c)[0], len(START) + 1, 2 ** 31 - 1)).alias("role"),
        unescape(halves(c)[1]).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Turn count and digests per conversation, read back from the formatted output.

    ``turns`` has one text per row (conv_id, turn, role, text). The digests cover every role
    and text, and all text under the loss mask.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(trained, "").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
