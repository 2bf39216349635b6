"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.corpus import assert_columns_match_sql, add_conflicting_columns
from tests.support import assert_same_rows, collect_tuples
from turnout.llm import chat, jobs, jobs_sql
from turnout.workspace import create_small_dataframe


def create_turns_df(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_one_training_example_with_full_history(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Héllo 🙂"),
        ("user", "Bye"),
        ("assistant", "<|im_end|>"),
        ("user", "?"),
    ]
    turns_df = create_turns_df(
        spark, [(1, turn, *row) for turn, row in enumerate(messages)][::-1]
    )
    examples = chat.expand_examples(turns_df).orderBy("n_turns").collect()
    assert (
        examples[0].text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHéllo 🙂<|im_end|>\n"
    )
    assert examples[2].text.startswith(examples[1].text) and examples[
        1
    ].text.startswith(examples[0].text)
    assert [
        (
            row.n_turns,
            row.text[row.loss_start : row.loss_end],
            row.trainable,
            row.is_last,
        )
        for row in examples
    ] == [
        (2, "Héllo 🙂", True, False),
        (4, r"<\|im_end|>", True, False),
        (5, "", False, True),
    ]
    with_marker = (
        chat.expand_examples(turns_df, train_on_end_marker=True)
        .orderBy("n_turns")
        .first()
    )
    assert (
        with_marker.text[with_marker.loss_start : with_marker.loss_end]
        == "Héllo 🙂<|im_end|>"
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_start|>",
        "<|im_end|>\n",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "é",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2))
        for _ in range(300)
    ]
    (example,) = (
        chat.expand_examples(
            create_turns_df(
                spark, [(1, turn, *row) for turn, row in enumerate(messages)]
            )
        )
        .select("text", chat.parse_turns(F.col("text")))
        .collect()
    )
    assert example[0].count("<|") == 2 * len(messages)
    assert collect_tuples(example[1]) == messages


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    long_conversation = [
        ("user" if turn % 2 else "assistant", f"{turn}" * (50_000 if turn == 70 else 1))
        for turn in range(129)
    ]
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "twice")] * 2 + [
        (None, 0, "assistant", None),
        (2, 0, "system", "alone"),
    ]
    rows += [(3, turn, *row) for turn, row in enumerate(long_conversation)]
    ordered_messages = {
        1: [
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            *[("assistant", "twice")] * 2,
            ("assistant", "last"),
        ],
        None: [("assistant", "")],
        2: [("system", "alone")],
        3: long_conversation,
    }
    expected = []
    for conv_id, messages in ordered_messages.items():
        replies = [text for role, text in messages if role == "assistant"]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(replies)
        expected.append(
            (
                conv_id,
                len(messages),
                digest(full_text),
                len(loss_text),
                digest(loss_text),
                len(replies),
            )
        )
    audit_df = chat.audit_examples(chat.expand_examples(create_turns_df(spark, rows)))
    assert_same_rows(audit_df.drop("formatted_chars"), expected)
    assert_same_rows(chat.audit_formatting(create_turns_df(spark, rows)), audit_df)


def test_chat_audit_matches_sql_on_sample_data(spark, sample_dir):
    conversations_df = jobs.read_corpus(spark, sample_dir, "conversations")
    assert_columns_match_sql(
        jobs.chat_audit(spark, sample_dir),
        jobs_sql.CHAT_DIGESTS,
        conversations=conversations_df,
    )
