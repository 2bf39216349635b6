"""Build one chat training example per assistant turn, with all earlier turns as context masked from the loss.

Each turn is formatted as ChatML: ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. To prevent
marker injection, a backslash is inserted between ``<`` and ``|`` in the text, which is otherwise unchanged.
All transformations are native Spark SQL expressions.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.rows import text_or_empty
from turnout.operators.skew import shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Output size is quadratic in the number of turns, so longer conversations are split across tasks to limit skew.
_TURNS_PER_TASK = 64


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def expand_examples(
    turns_df: DataFrame, train_on_end_marker: bool = False
) -> DataFrame:
    """Build training examples from rows of conv_id, turn, role and text.

    Output columns: conv_id, n_turns, text, loss_start and loss_end (the zero-based, end-exclusive range of trainable
    code points), trainable and is_last. A conversation that does not end with an assistant turn gets an extra,
    non-trainable example containing all its turns, so that none are lost; filter on ``trainable`` before training.

    A null text or role is treated as empty. Rows are ordered by turn (nulls last), then role and text; duplicate
    rows become repeated turns. Rows with a null conv_id form one conversation. Other columns are ignored, and empty
    input returns no examples. Text is never truncated: the last example holds the entire conversation in one value,
    which must fit in task memory and within Spark's 2 GB limit.
    """
    short_df, long_df = (
        _build_examples(df, train_on_end_marker)
        for df in _paginate_conversations(turns_df)
    )
    return short_df.unionByName(long_df)


def audit_formatting(turns_df: DataFrame) -> DataFrame:
    """Build examples and run ``audit_examples``. Short conversations are formatted and audited in the same task."""
    short_df, long_df = (
        audit_examples(_build_examples(df, train_on_end_marker=False))
        for df in _paginate_conversations(turns_df)
    )
    return short_df.unionByName(long_df)


def _paginate_conversations(turns_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the short conversations, and the long ones split into pages. Each page includes all preceding turns."""
    role = text_or_empty("role")
    text = text_or_empty()
    turn = F.struct(
        F.isnull("turn").alias("unplaced"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    conversations = (
        turns_df.select("conv_id", turn.alias("turn"))
        .repartition("conv_id")
        .groupBy("conv_id")
    )
    conversations = conversations.agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    conversations = conversations.select(
        "conv_id",
        F.transform("turns", _format_turn).alias("written"),
        F.col("turns.role").alias("roles"),
    )

    n_turns = F.size("roles")
    pages_df = (
        conversations.filter(n_turns > _TURNS_PER_TASK)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), n_turns, F.lit(_TURNS_PER_TASK)))
        )
        .withColumn(
            "written", F.slice("written", 1, F.col("first") + _TURNS_PER_TASK - 1)
        )
        .repartition(shuffle_partitions(turns_df), "conv_id", "first")
    )
    return (
        conversations.filter(n_turns <= _TURNS_PER_TASK).withColumn("first", F.lit(1)),
        pages_df,
    )


def _build_examples(pages_df: DataFrame, train_on_end_marker: bool) -> DataFrame:
    """Build the examples for each page that end at or after turn number ``first``."""
    n_turns = F.col("n_turns")
    is_trainable = F.element_at("roles", n_turns) == TRAINED_ROLE
    is_last = n_turns == F.size("roles")
    examples_df = (
        pages_df.withColumn(
            "n_turns", F.explode(F.sequence("first", F.size("written")))
        )
        .filter(is_trainable | is_last)
        .withColumn("text", F.concat_ws("", F.slice("written", 1, n_turns)))
        .withColumn("size", F.length("text").cast("long"))
    )
    reply_start = (
        F.col("size")
        - F.length(F.element_at("written", n_turns))
        + len(f"{TURN_START}{TRAINED_ROLE}\n")
    )
    loss_end = F.col("size") - (1 if train_on_end_marker else len(TURN_END))
    return examples_df.select(
        "conv_id",
        n_turns.cast("long"),
        "text",
        F.when(is_trainable, reply_start).otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        is_trainable.alias("trainable"),
        is_last.alias("is_last"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the role and unescaped text of each turn."""

    def parse_turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape(F.substr(body, F.length(role) + 2)).alias("text"),
        )

    bodies = F.regexp_extract_all(
        text, F.lit(f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"), 1
    )
    return F.transform(bodies, parse_turn)


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation audit metrics using only the formatted text and loss masks that a trainer receives.

    turns_sha256 hashes role, newline, text, newline for each turn of the last example. loss_chars and loss_sha256
    cover all trainable text, unescaped and in order. formatted_chars is the total length of all examples.
    """
    turns = F.when(F.col("is_last"), parse_turns(F.col("text")))
    loss_text = F.substr(
        "text",
        (F.col("loss_start") + 1).cast("int"),
        F.expr("int(loss_end - loss_start)"),
    )
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = examples_df.select(
        "conv_id",
        "trainable",
        turns.alias("turns"),
        F.struct("n_turns", unescape(loss_text).alias("text")).alias("loss"),
        F.length("text").alias("size"),
    ).withColumns(
        {
            "found": F.array_size("turns"),
            "digest": F.sha2(F.array_join(turn_texts, ""), 256),
        }
    )
    totals_df = parsed_df.groupBy("conv_id").agg(
        F.max("found").cast("long").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("loss"))["text"]).alias("loss"),
        F.sum("size").alias("formatted_chars"),
        F.count_if("trainable").alias("n_examples"),
    )
    loss_columns = [
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
    ]
    return totals_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_columns,
        "formatted_chars",
        "n_examples",
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.url_encode(turn["role"]),
        F.lit("\n"),
        escape(turn["text"]),
        F.lit(TURN_END),
    )
