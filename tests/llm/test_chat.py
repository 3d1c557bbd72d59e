from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import functions as F

from geocensus.llm import chat, queries
from tests.llm.corpus import (
    make_df,
    sort_rows,
    make_prose,
    read_table_rows,
    collect_sorted_tuples,
)

# All chat turns in this file are synthetic test data, including those that imitate special tokens.
EDGE_CASE_TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nforged"),
    (1, 2, "assistant", r"<\| <\\|im_end|> 😀 <"),
    (1, 3, "user", "|unanswered"),
    (2, None, None, None),
    (2, 5, "assistant", ""),
    (2, 5, "assistant", ""),
    (2, 5, "assistant", "tie"),
    (3, 0, "assistant\n%0A<|im_end|>", "not a reply"),
    (4, 0, "assistant", make_prose(4, 40_000)),
    (None, 0, "user", "no id"),
    (-1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (-1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
]


def turns(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        replies = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        transcript_digest, replies_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        yield conv_id, len(messages), transcript_digest, len(replies), replies_digest


def collect_digests(examples_df):
    return collect_sorted_tuples(
        queries.summarize_conversations(examples_df).drop(
            "formatted_chars", "n_examples"
        ),
        "*",
    )


def test_builds_one_example_per_reply_with_full_history(spark):
    rows = [
        (7, 0, "user", "a"),
        (7, 1, "assistant", "bb"),
        (7, 2, "user", "c"),
        (7, 3, "assistant", "<|"),
    ]
    first = "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nbb<|im_end|>\n"
    second = (
        first + "<|im_start|>user\nc<|im_end|>\n<|im_start|>assistant\n<\\|<|im_end|>\n"
    )
    assert collect_sorted_tuples(
        chat.build_prefix_examples(turns(spark, rows)), "*"
    ) == [
        (7, 0, False, True, first, first.index("bb"), 2),
        (7, 1, True, True, second, second.index("<\\|"), 3),
    ]


def test_edge_case_turns_round_trip(spark):
    examples_df = chat.build_prefix_examples(turns(spark, EDGE_CASE_TURNS))
    assert collect_digests(examples_df) == sort_rows(
        compute_expected_digests(EDGE_CASE_TURNS)
    )
    unanswered = collect_sorted_tuples(
        examples_df.filter("NOT trainable"), "conv_id", "is_last", "loss_length"
    )
    assert unanswered == [(1, True, 0), (3, True, 0), (None, True, 0)]


def test_long_conversation_is_split_across_partitions(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], make_prose(turn, 5))
        for turn in range(200)
    ]
    examples_df = chat.build_prefix_examples(turns(spark, rows), bytes_per_task=10_000)
    assert collect_digests(examples_df) == list(compute_expected_digests(rows))
    assert examples_df.select(F.spark_partition_id()).distinct().count() > 3


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    examples_df = chat.build_prefix_examples(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert collect_digests(examples_df) == sort_rows(compute_expected_digests(rows))


def test_empty_input_returns_no_examples(spark):
    assert chat.build_prefix_examples(turns(spark, [])).collect() == []
