"""Chat transcripts as training text, with Spark expressions only.

A transcript is a sequence of blocks, one for each run of turns of the same role::

    <|turn|>user<|text|>first text<|next|>second text<|turn|>assistant<|text|>answer<|end|>

Inside roles and texts, ``<|`` becomes ``<\\|``, and one backslash is added where some stand there
already, so control strings never come from a text and reading back restores every character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per ``conv_id``: ``formatted`` text and its ``loss_mask``.

    The mask has one (``skip``, ``learn``) pair of character counts per turn: characters to pass
    over, then characters to learn, which are the text of assistant turns. Turns are sorted by
    ``turn``, null first, then by role and text, so ties and repeated rows have a fixed order. Null
    roles and texts count as empty. A turn without a ``conv_id`` is a conversation of its own. Other columns
    are ignored; an empty table gives an empty result.
    """
    # Turns without an id cannot be told apart by conversation, so each of them stands alone.
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    rows = turns.select(
        "conv_id", alone.alias("alone"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped = rows.groupBy("conv_id", "alone").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )

    def role(i: Column) -> Column:
        return F.element_at("turns", i)["role"]

    n = F.size("turns")
    first = F.filter(F.sequence(F.lit(1), n), lambda i: F.when(i > 1, role(i) != role(F.greatest(i - 1, F.lit(1))))
                     .otherwise(True))
    merged = F.transform("first", lambda i, k: F.slice(
        "turns", i, F.coalesce(F.try_element_at("first", k + 2), n + 1) - i))

    def head(block: Column) -> Column:
        return F.concat(F.lit(TURN), escape(block[0]["role"]), F.lit(TEXT))

    def texts(block: Column) -> Column:
        return F.transform(block, lambda t: escape(t["text"]))

    def counts(block: Column) -> Column:
        def count(text: Column, i: Column) -> Column:
            before = F.when(i == 0, F.char_length(head(block))).otherwise(len(NEXT))
            learned, length = block[0]["role"] == LEARNED_ROLE, F.char_length(text)
            return F.struct(F.when(learned, before).otherwise(before + length).alias("skip"),
                            F.when(learned, length).otherwise(0).alias("learn"))

        return F.transform(texts(block), count)

    blocks = grouped.withColumn("first", first).select("conv_id", merged.alias("blocks"))
    written = F.transform("blocks", lambda b: F.concat(head(b), F.array_join(texts(b), NEXT)))
    return blocks.select(
        "conv_id",
        F.concat(F.array_join(written, ""), F.lit(END)).alias("formatted"),
        F.flatten(F.transform("blocks", counts)).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation: array of ``role``, ``text``, escaped ``length`` and ``before``.

    ``before`` counts the characters between the text and the one before it.
    """

    def block(b: Column) -> Column:
        parts = F.split(b, r"<\|text\|>")
        return F.transform(
            F.split(parts[1], r"<\|next\|>"),
            lambda t, i: F.struct(
                unescape(parts[0]).alias("role"), unescape(t).alias("text"),
                F.char_length(t).alias("length"),
                F.when(i == 0, F.char_length(parts[0]) + len(TURN) + len(TEXT)).otherwise(len(NEXT))
                .alias("before"),
            ),
        )

    inside = F.substring(
        formatted, F.lit(len(TURN) + 1), F.char_length(formatted) - len(TURN) - len(END)
    )
    return F.flatten(F.transform(F.split(inside, r"<\|turn\|>"), block))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of what is read back from formatted conversations and their loss masks.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break;
    ``loss_sha256`` and ``loss_chars`` cover the texts under the loss mask. The mask must lead from text
    to text: what it skips and learns for a turn is checked against where that turn was read, so a
    mask that is shifted anywhere raises an error.
    """
    read = formatted.withColumn("read", read_turns(F.col("formatted")))

    def text_under_mask(z: Column) -> Column:
        turn, skip, learn = z["read"], z["loss_mask"]["skip"], z["loss_mask"]["learn"]
        passed = (learn == 0) & (skip == turn["before"] + turn["length"])
        learned = (learn == turn["length"]) & (skip == turn["before"])
        return F.when(learned, turn["text"]).when(passed, "").otherwise(
            F.raise_error(F.lit("the loss mask does not fit the formatted text")))

    under_mask = F.transform(F.arrays_zip("read", "loss_mask"), text_under_mask)
    every = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.withColumn("learned", F.array_join(under_mask, "")).select(
        "conv_id",
        F.size("read").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(every, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def read_conversations(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/conversations.parquet")
