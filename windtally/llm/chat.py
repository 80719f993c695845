"""Chat turns as one training text, with typed content parts and a loss mask in the markup.

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|answer|>Hi<|end|>

Text behind ``<|answer|>`` counts for the loss, up to ``<|end|>``; all other text
doesn't.  Inside texts and roles, a backslash follows every ``<``, so no text can
imitate the markup, not even one that is spread over several parts, and reading
back restores it exactly.  Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, ANSWER, END = "<|turn|>", "<|text|>", "<|answer|>", "<|end|>"
TRAINED_ROLE = "assistant"
# Tokens that a placeholder stands for: a fixed number for each unit of the part
# (image tiles, seconds of audio, document pages).
TOKENS_A_UNIT = {"image": 256, "audio": 25, "document": 512}


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def content(parts: Column) -> Column:
    """Content parts (kind, text, ref, units) as escaped text; other kinds than text become placeholders such as ``<|image|>``."""
    one = lambda part: F.when(part["kind"].isin(*TOKENS_A_UNIT), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escaped(F.coalesce(part["text"], F.lit(""))))
    return F.array_join(F.transform(parts, one), "")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, attachments and expanded_tokens.

    ``turns`` has conv_id, turn, role and either ``text`` or ``parts``, an array of
    (kind, text, ref, units).  Parts are visited in order; each that isn't text
    leaves a placeholder and an attachment (turn, place, kind, ref, tokens).  Null
    texts and roles are empty ones, turns without a number come first, and rows of
    equal turn go by role, then content.
    """
    if "parts" not in turns.columns:
        text = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"), F.lit(0).cast("bigint").alias("units"))
        turns = turns.withColumn("parts", F.array(text))
    role = F.coalesce("role", F.lit(""))
    opening = F.when(role == TRAINED_ROLE, F.lit(ANSWER)).otherwise(F.lit(TEXT))
    markup = F.concat(F.lit(TURN), escaped(role), opening, content(F.coalesce("parts", F.array())), F.lit(END))
    sizes = F.create_map(*[F.lit(x) for pair in TOKENS_A_UNIT.items() for x in pair])
    attached = F.filter(F.transform("parts", lambda part, place: F.struct(
        F.col("turn"), place.alias("place"), part["kind"].alias("kind"), part["ref"].alias("ref"),
        (sizes[part["kind"]] * F.coalesce(part["units"], F.lit(1))).cast("bigint").alias("tokens"),
    )), lambda attachment: attachment["tokens"].isNotNull())
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), markup.alias("markup"), attached.alias("attached")).alias("row"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return chats.select(
        "conv_id", F.array_join("rows.markup", "").alias("formatted"), F.flatten("rows.attached").alias("attachments")
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: role, text (placeholders as they are) and trained."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda piece: piece != "")
    body = r"(?s)^<\|turn\|>(.*?)<\|(text|answer)\|>(.*)$"
    return F.transform(pieces, lambda piece: F.struct(
        unescaped(F.regexp_extract(piece, body, 1)).alias("role"), unescaped(F.regexp_extract(piece, body, 3)).alias("text"),
        (F.regexp_extract(piece, body, 2) == "answer").alias("trained"),
    ))


def formatting_report(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back: turns, their digest, and the text under the loss mask."""
    read = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
