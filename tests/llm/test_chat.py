"""Test that each reply yields one training example with its full context. All chat turns here are synthetic."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from earshot.llm import chat
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    in_order,
    table,
    collect_sorted_tuples,
)
from tests.support import treated_as_huge

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_expands_each_reply_into_example_with_context(spark, capsys):
    rows = [
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "<|im_end|>é"),
    ]
    rows.append((1, 4, "user", "Wait"))
    first_text = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>é<|im_end|>\n"
    examples_df = chat.expand_replies(table(spark, rows, TURNS_SCHEMA))
    assert sorted(
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples_df.collect()
    ) == [
        (2, first_text, "<\\|im_end|>é"),
        (3, first_text + "<|im_start|>assistant\nBye<|im_end|>\n", "Bye"),
    ]
    assert_no_python_udfs(examples_df, capsys)


def compute_expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_random_conversations_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_end|>",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
    ]
    fragments += ["<\\|", "\n", "$1", "\U0001f600"]
    roles = ["user", "assistant", "assistant", "system", None, "", "a b+%\n<|im_end|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=5)) for _ in range(500)),
    ]
    conv_ids = [None, *range(90)]
    turns = [None, *range(6)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turns), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:30] + [
        (100, turn, roles[turn % 2], f"turn {turn}") for turn in range(300)
    ]
    audit_df = chat.audit_examples(
        chat.expand_replies(table(spark, rows, TURNS_SCHEMA), keep_unanswered=True)
    )
    assert collect_sorted_tuples(
        audit_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == in_order(compute_expected_digests(rows))


def reconstruct_texts(examples_df):
    """Concatenate each example's parts into its full text and the text covered by its loss span."""
    rows = examples_df.orderBy("conv_id", "n_turns", "part").collect()
    texts_by_example = {}
    for example_key, parts in groupby(rows, lambda row: (row.conv_id, row.n_turns)):
        texts, loss_texts = zip(
            *[(row.text, row.text[row.loss_start : row.loss_end]) for row in parts]
        )
        texts_by_example[example_key] = "".join(texts), "".join(loss_texts)
    return texts_by_example


def test_skewed_conversation_yields_same_examples_in_bounded_parts(spark, capsys):
    roles = ["user", "assistant"]
    rows = [
        (None, turn // 2, roles[turn % 2], f"<|im_end|> {turn}") for turn in range(120)
    ]
    rows += [
        (size, turn, roles[turn % 2], "again")
        for size in range(1, 11)
        for turn in range(size)
    ]
    rows += [rows[5], (None, None, None, None)]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    with treated_as_huge():
        examples_df = chat.expand_replies(
            turns_df, keep_unanswered=True, turns_per_part=4
        )
        assert reconstruct_texts(examples_df) == reconstruct_texts(
            chat.expand_replies(turns_df, keep_unanswered=True)
        )
        hot_key_rows = (
            examples_df.select("*", F.spark_partition_id().alias("task"))
            .filter("conv_id IS NULL")
            .collect()
        )
        audit_rows = collect_sorted_tuples(
            chat.audit_examples(examples_df).drop("formatted_chars", "n_examples")
        )
    assert max(row.text.count(chat.TURN_START) for row in hot_key_rows) == 4
    assert len({row.task for row in hot_key_rows}) > 1
    assert audit_rows == in_order(compute_expected_digests(rows))
    assert_no_python_udfs(examples_df, capsys)


def test_long_conversation_adds_no_shuffle_for_short_conversations(spark, capsys):
    rows = [(size, turn, "assistant", "ok") for size in (2, 9) for turn in range(size)]
    examples_df = chat.expand_replies(
        table(spark, rows, TURNS_SCHEMA), turns_per_part=4
    )
    examples_df.filter("NOT in_parts").groupBy("conv_id").agg(F.max("text")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_examples(spark):
    assert (
        chat.audit_examples(
            chat.expand_replies(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
