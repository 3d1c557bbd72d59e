"""Convert conversations into training examples, one per assistant turn with all preceding turns as context."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.llm.text import null_to_empty

# A turn is serialized as START, role, newline, text, END.
START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
BYTES_PER_TASK = 16 << 20

_ASSISTANT_HEADER = f"{START}{TRAINED_ROLE}\n"
_ROLE_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]


def escape(text: Column) -> Column:
    r"""Escape special tokens by adding a backslash: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _serialize_turn(turn: Column) -> Column:
    role = turn["role"]
    for raw, escaped in _ROLE_ESCAPES:
        role = F.replace(role, F.lit(raw), F.lit(escaped))
    return F.concat(F.lit(START), role, F.lit("\n"), escape(turn["text"]), F.lit(END))


def _parse_turn(written: Column) -> Column:
    header = F.substring_index(written, "\n", 1)
    role = F.substr(header, F.lit(len(START) + 1))
    for raw, escaped in reversed(_ROLE_ESCAPES):
        role = F.replace(role, F.lit(escaped), F.lit(raw))
    return F.struct(
        role.alias("role"),
        unescape(F.substr(written, F.length(header) + 2)).alias("text"),
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text back into the original `role` and `text` of each turn."""
    return F.transform(
        F.filter(F.split(text, re.escape(END)), lambda written: written != ""),
        _parse_turn,
    )


def extract_trained_text() -> Column:
    """Return the unescaped text covered by the loss mask in a row from `build_prefix_examples`."""
    return unescape(
        F.substr(F.col("text"), F.col("loss_start") + 1, F.col("loss_length"))
    )


def build_prefix_examples(
    turns_df: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into one example per assistant turn.

    Returns `conv_id`, zero-based `example_no`, `is_last`, `trainable`, the `text` up to and including that
    turn, and the loss mask as `loss_start` (zero-based) and `loss_length` in code points. The mask covers
    only that reply. If a conversation does not end with an assistant turn, a final non-trainable example
    with an empty mask contains the full conversation, so no turn is lost.

    A conversation must fit in one row, since its last example contains all of it. Output size is quadratic
    in conversation length, so output above `bytes_per_task` is split across tasks. Null roles and texts are
    treated as empty. Null turn numbers sort first, ties are broken by role and text, and duplicate rows are
    kept as separate turns. Rows with a null `conv_id` form one conversation, and empty input yields no examples.
    Other columns are ignored, regardless of their names.
    """
    short_df, long_df = build_examples_by_length(turns_df, bytes_per_task)
    return short_df.union(long_df)


def build_examples_by_length(
    turns_df: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix examples of short and long conversations separately. Short ones stay partitioned by `conv_id`."""
    turn = F.struct(
        "turn", null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    serialized_turns = F.transform(F.sort_array(F.collect_list(turn)), _serialize_turn)
    conversations_df = turns_df.groupBy("conv_id").agg(
        serialized_turns.alias("written")
    )

    n_turns = F.size("written")
    end_positions = F.transform(
        "written",
        lambda x, i: F.when(
            x.startswith(_ASSISTANT_HEADER) | (i + 1 == n_turns), i + 1
        ),
    )
    n_bytes = F.aggregate(
        "written", F.lit(0).cast("long"), lambda acc, x: acc + F.octet_length(x)
    )
    n_partitions = int(turns_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_splits = F.least(
        F.ceil(n_bytes * F.size("ends") / bytes_per_task),
        F.size("ends"),
        F.lit(n_partitions),
    )
    sized_df = conversations_df.withColumn(
        "ends", F.array_compact(end_positions)
    ).withColumn("n_shares", n_splits)

    long_df = sized_df.filter("n_shares > 1").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    short_df = sized_df.filter("n_shares = 1").withColumn("share", F.lit(0))
    return _expand_examples(short_df), _expand_examples(
        long_df.repartition(n_partitions, "conv_id", "share")
    )


def _expand_examples(splits_df: DataFrame) -> DataFrame:
    """Explode each row into one example per position in `ends`, keeping those assigned to the row's split (`share`)."""
    exploded_df = splits_df.select(
        "*", F.posexplode("ends").alias("example_no", "end")
    ).filter("example_no % n_shares = share")
    last_turn = F.element_at("written", F.col("end"))
    text = F.concat_ws("", F.slice("written", 1, F.col("end")))
    is_trainable = last_turn.startswith(_ASSISTANT_HEADER)
    loss_length = F.when(
        is_trainable, F.length(last_turn) - len(_ASSISTANT_HEADER) - len(END)
    ).otherwise(0)
    return exploded_df.select(
        "conv_id",
        "example_no",
        (F.col("end") == F.size("written")).alias("is_last"),
        is_trainable.alias("trainable"),
        text.alias("text"),
        (F.length(text) - len(END) - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
    )
