"""Formats chats with typed content parts into one training string each, with DataFrame functions only.

Each message holds parts of kind ``text``, ``image``, ``audio`` or ``document``. They are flattened in order: text
is written as it is, an attachment leaves a placeholder. The attachments are listed beside the string with their
reference, the offset of their placeholder and the number of tokens that it expands to.

``<|`` starts a control string of the template. In texts, ``<|`` gets a backslash in between, and one more if there
are some already; taking one away restores the text, so a message can't forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
START, END = "<|im_start|>", "<|im_end|>"
#: An image takes one token for each square of this many pixels a side.
PATCH = 28
#: Tokens for a second of audio and for a page of a document.
AUDIO_RATE, PAGE_TOKENS = 25, 256


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_out(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_parts(text: Column) -> Column:
    """The parts of a message that has only a text; null is an empty text."""
    none = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(
        F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), *[F.lit(None).cast(t).alias(c) for c, t in none.items()])
    )


def _attached(part: Column) -> Column:
    return F.coalesce(part["kind"].isin("image", "audio", "document"), F.lit(False))


def _joined(parts: Column) -> Column:
    """The parts with neighbouring texts as one, so that a control string spread over several texts is escaped too."""
    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        text = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        follows = (F.size(done) > 0) & ~_attached(last) & ~_attached(part)
        return F.when(follows, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(last.withField("text", text)))).otherwise(F.concat(done, F.array(part)))

    return F.when(F.size(parts) > 1, F.aggregate(parts, F.array().cast(f"array<{PART}>"), add)).otherwise(parts)


def _written(part: Column) -> Column:
    return F.when(_attached(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))


def _tokens(part: Column) -> Column:
    image = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    size = F.when(part["kind"] == "image", image).when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_RATE)).otherwise(part["pages"] * PAGE_TOKENS)
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``messages(conv_id, turn, role, parts)``.

    ``formatted``: the string. ``loss``: ``start, length`` of each assistant body in it, in characters.
    ``attachments``: ``kind, ref, offset, tokens`` in order. ``expanded_tokens``: the sum of those tokens. Messages
    are ordered by turn, null turns first, then role and parts; repeated messages are all kept. Null roles are empty,
    null parts are none, and a part of unknown kind counts as text. An attachment of unknown size takes one token.
    """
    pieces = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array()).cast(f"array<{PART}>").alias("parts")
    ).withColumn("parts", _joined(F.col("parts")))
    pieces = pieces.withColumn("written", F.transform("parts", _written))
    pieces = pieces.withColumn("head", F.concat(F.lit(START), _role_out(F.col("role")), F.lit("\n"))).withColumn("body", F.array_join("written", ""))
    pieces = pieces.withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "piece", F.to_json("parts"))
    pieces = pieces.withColumn("at", F.row_number().over(order)).withColumn(
        "start", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece") + F.length("head")
    )
    before = F.transform("written", lambda _, k: F.aggregate(F.slice(F.col("written"), 1, k), F.lit(0), lambda a, w: a + F.length(w)))
    placed = F.zip_with("parts", before, lambda part, offset: F.struct(
        part["kind"].alias("kind"), part["ref"].alias("ref"), (F.col("start") + offset).alias("offset"), _tokens(part).alias("tokens")))
    pieces = pieces.withColumn("attached", F.filter(placed, lambda p: p["kind"].isin("image", "audio", "document")))
    span = F.when(F.col("role") == "assistant", F.struct(F.col("start"), F.length("body").cast("long").alias("length")))
    turns = F.array_sort(F.collect_list(F.struct("at", "piece", span.alias("span"), "attached")))
    return (
        pieces.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.piece", "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"),
            F.flatten("turns.attached").alias("attachments"),
        )
        .withColumn("expanded_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Adds to the output of ``format_chats``: ``turns`` (``role, text``) and ``loss_text``, parsed from the string.

    Placeholders of attachments stay in the texts.
    """
    pieces = F.split("formatted", r"<\|im_start\|>")
    raw = F.slice(pieces, F.lit(2), F.size(pieces))
    turns = F.transform(raw, lambda x: F.struct(
        _role_in(F.substring_index(x, "\n", 1)).alias("role"),
        unescaped(F.substring(x, F.instr(x, "\n") + 1, F.length(x) - F.instr(x, "\n") - len(END) - 1)).alias("text"),
    ))
    loss = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.withColumn("turns", turns).withColumn("loss_text", F.array_join(loss, ""))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and hashes of what ``read_chats`` finds, one row per conversation."""
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "expanded_tokens",
    )
