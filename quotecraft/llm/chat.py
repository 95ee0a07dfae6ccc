"""Chat transcripts as training text, with turns that can be read back exactly.

A turn is rendered as ``<|im_start|>role``, a line break, the text, then
``<|im_end|>`` and a line break. Each turn is parsed again right after
rendering. If that does not give the same turn, as with a text that holds
control strings itself, the text is escaped, and the parser undoes it.

Escaping adds a backslash between ``<`` and ``|``, also where there are some
already, so that it can be undone. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def render(role: Column, text: Column) -> Column:
    """One turn. Roles are URL-encoded, which leaves plain names as they are."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(f"{END}\n"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text).

    A text ends at the next ``<|``; rendered texts hold none of their own.
    """

    def turn(chunk: Column) -> Column:
        role = F.substring_index(chunk, "\n", 1)
        body = F.substring(chunk, F.length(role) + 2, F.length(chunk))
        return F.struct(
            F.try_url_decode(role).alias("role"), unescape(F.substring_index(body, "<|", 1)).alias("text")
        )

    chunks = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(chunks, 2, F.greatest(F.size(chunks) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, formatted`` and ``loss_spans``, the array of (start,
    length) in code points, from 0, of the assistant's texts in ``formatted``.

    Turns are ordered by number, null first, then by role and text; repeated
    rows stay. Null roles and texts are empty.
    """
    rows = turns.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).where("conv_id is not null")
    source = F.array(F.struct("role", "text"))
    same = F.coalesce(parse(render(F.col("role"), F.col("text"))) == source, F.lit(False))
    rows = rows.withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    rows = rows.withColumn("rendered", render(F.col("role"), F.col("body")))

    before = (
        Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    )
    header = F.length("rendered") - F.length("body") - len(END) - 1
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0)) + header)
    in_order = F.sort_array(F.collect_list(F.struct("start", "role", "rendered", F.length("body").alias("length"))))
    talks = rows.groupBy("conv_id").agg(in_order.alias("t"))
    answers = F.filter("t", lambda t: t["role"] == "assistant")
    return talks.select(
        "conv_id",
        F.array_join("t.rendered", "").alias("formatted"),
        F.transform(answers, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
    )


def texts_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts that the loss spans mark."""
    return F.transform(
        loss_spans,
        lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
    )
