"""Chat training text from typed messages, written with DataFrame functions only.

A message holds content parts: text, image, audio or document.  A visitor turns them, in order, into
text and placeholders, and records what each placeholder stands for and how many tokens it will
take up.  A conversation is the chain of its turns::

    <|turn|>user<|text|>What is this?<|image|><|end|><|turn|>assistant<|text|>A map.<|end|>

Control strings inside texts and roles get a backslash after their first character (and one more
where they already have some), so a text can neither open a turn nor lose a character.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# Tokens that a part takes up when it does not say so itself.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART_TYPE = "array<struct<type:string,text:string,ref:string,tokens:bigint>>"

_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL_TAIL = r"\||/?s>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL_TAIL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL_TAIL})", "$1$2$3")


def text_part(text: Column) -> Column:
    """Content parts of a message that is plain text."""
    nothing = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.alias("ref"), nothing.alias("tokens"))
    return F.array(part).cast(PART_TYPE)


def flatten_parts(parts: Column, part_tokens: Mapping[str, int] = PART_TOKENS) -> tuple[Column, Column]:
    """The visitor: a message's text with placeholders, and its attachments in placeholder order.

    Null text and null parts are empty; a part of another type is treated as text.  Neighbouring texts are
    escaped as one, so that parts of a control string can't join up.
    """
    parts = F.filter(F.coalesce(parts, F.array().cast(PART_TYPE)), lambda p: p.isNotNull())
    attached = lambda p: F.coalesce(p.type.isin(*part_tokens), F.lit(False))

    def visit(seen, part):
        done = F.concat(seen.done, F.array(escape(seen.text), F.concat(F.lit("<|"), part.type, F.lit("|>"))))
        return F.when(attached(part), F.struct(done.alias("done"), F.lit("").alias("text"))).otherwise(
            F.struct(seen.done.alias("done"), F.concat(seen.text, F.coalesce(part.text, F.lit(""))).alias("text")))

    def tokens(part):
        default = F.coalesce(*[F.when(part.type == kind, n) for kind, n in part_tokens.items()])
        return F.coalesce(part.tokens, default.cast("long"))

    attachments = F.transform(F.filter(parts, attached), lambda p: F.struct(
        p.type.alias("type"), p.ref.alias("ref"), tokens(p).alias("tokens")))
    nothing = F.struct(F.array().cast("array<string>").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(F.array_join(seen.done, ""), escape(seen.text))), attachments


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``messages`` (conv_id, turn, role, parts); other columns are ignored.

    Turns are ordered by ``turn`` (null first), equal ones by role and content; repeated rows stay.
    Rows with a null conv_id form one conversation.  ``spans`` is the loss mask.  It has an entry for
    each turn: where the turn begins in ``formatted``, where its content begins and ends (code points, end
    exclusive), and whether the loss covers that content, which it does for ``trained_role``.
    ``attachment_tokens`` is what the placeholders expand to.
    """
    body, attachments = flatten_parts(F.col("parts"))
    role = F.coalesce(F.col("role"), F.lit(""))
    turns = messages.select("conv_id", "turn", role.alias("role"), body.alias("body"), attachments.alias("attachments"))
    head = F.concat(F.lit(_TURN), escape(F.col("role")), F.lit(_TEXT))
    turns = turns.withColumn("head", head).withColumn("size", F.length("head") + F.length("body") + len(_END))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "body")
    begin = F.coalesce(F.sum("size").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    placed = turns.select("conv_id", F.struct(
        begin.alias("begin"), (F.col("role") == trained_role).alias("trained"), "head", "body", "attachments").alias("t"))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def span(t):
        start = t.begin + F.length(t.head)
        return F.struct(t.begin.alias("turn_begin"), start.alias("begin"), (start + F.length(t.body)).alias("end"),
                        t.trained.alias("trained"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(_END))), "")
    listed = F.flatten(F.transform("turns", lambda t: t.attachments))
    return chats.select(
        "conv_id", text.alias("formatted"), F.transform("turns", span).alias("spans"), listed.alias("attachments"),
        F.aggregate(listed, F.lit(0).cast("long"), lambda total, a: total + a.tokens).alias("attachment_tokens"))


def _segments(formatted: Column) -> Column:
    return F.filter(F.split(formatted, r"<\|turn\|>"), lambda s: s != "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of role and text, control strings restored."""
    return F.transform(_segments(formatted), lambda s: F.struct(
        unescape(F.substring_index(s, _TEXT, 1)).alias("role"),
        unescape(F.regexp_extract(s, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)).alias("text")))


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask.  Each is cut from its own turn, so long conversations stay cheap."""
    kind = "array<struct<segment:string,span:struct<turn_begin:bigint,begin:bigint,end:bigint,trained:boolean>>>"
    turns = F.filter(F.arrays_zip(_segments(formatted), spans).cast(kind), lambda t: t.span.trained)

    def cut(t):
        start = t.span.begin - t.span.turn_begin - len(_TURN) + 1
        return unescape(F.substring(t.segment, start.cast("int"), (t.span.end - t.span.begin).cast("int")))

    return F.transform(turns, cut)


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text ``messages`` (conv_id, turn, role, text) and digest what is read back from the result."""
    chats = format_chats(messages.withColumn("parts", text_part(F.col("text"))))
    read = chats.select("conv_id", "formatted", "attachment_tokens", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(read_loss_texts(F.col("formatted"), F.col("spans")), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens")
