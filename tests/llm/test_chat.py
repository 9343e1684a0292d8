"""Test chat templates with hand-computed examples and adversarial round trips. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm.chat import ChatTemplate, expand_replies, parse_examples
from tallyhouse.llm.queries import chat_round_trip
from tests.compare import get_physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, read_sample_rows

END = "<|end|>"
TAG_TEMPLATE = ChatTemplate(
    "<|go|>", {"user": ("<|q|>", END), "assistant": ("<|a|>", END)}, ("<(", "<)", END)
)
SHORT_TURNS = [
    (1, 2, "user", "More?"),
    (1, 0, "user", "Hé </s>"),
    (1, 1, "assistant", "🙂 hi"),
    (2, 5, "assistant", None),
]


def make_conversations_df(spark, turns):
    df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {
            name: lit(name)
            for name in ("end", "marked", "n_turns", "whole", "cuts", "a.b")
        }
    )


def sort_turns(turns):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    return turns_by_conv


def make_adversarial_turns(template):
    """Build turns from full and partial control strings and backslashes, including nulls and duplicate turn numbers."""
    rng = random.Random(13)
    fragments = [
        part
        for control in template.controls
        for part in (control, control[0], control[1:], control[:-1])
    ]
    fragments += ["\\"] * 20 + ["$1", "\n"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    roles = ["user", "assistant", "assistant", "system", "Assistant", None]
    turn_keys = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(12)]))
        for _ in range(600)
    ]
    turns = [
        (*key, rng.choice([*roles, make_adversarial_text()]), make_adversarial_text())
        for key in turn_keys
    ]
    long_texts = ["long " * 400_000, "<" + "\\" * 100_000]
    edge_cases = [
        (100, n, role, text)
        for n, text in enumerate(EDGE_CASE_TEXTS + long_texts)
        for role in ("user", "assistant")
    ]
    return [*turns, *turns[:20], *edge_cases]


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    first_example = r"<s>[INST]Hé <\/s>[/INST][REPLY]🙂 hi</s>"
    answered = [
        (1, 2, first_example, 31, 35, False),
        (2, 1, "<s>[REPLY]</s>", 10, 10, True),
    ]
    turns = make_conversations_df(spark, SHORT_TURNS)
    assert rows(expand_replies(turns)) == answered
    unanswered = (1, 3, first_example + "[INST]More?[/INST]", 57, 57, True)
    assert rows(expand_replies(turns, keep_unanswered=True)) == [
        answered[0],
        unanswered,
        answered[1],
    ]
    assert rows(
        expand_replies(turns, train_closing=True), "loss_start", "loss_end"
    ) == [(10, 14), (31, 39)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), TAG_TEMPLATE], ids=["instruct", "tags"]
)
def test_each_example_contains_exactly_the_turns_up_to_its_reply(spark, template):
    turns = make_adversarial_turns(template)
    examples = expand_replies(make_conversations_df(spark, turns), template)
    loss_text = expr("substr(text, int(loss_start + 1), int(loss_end - loss_start))")
    parsed = examples.select(
        "conv_id",
        template.parse(examples.text),
        template.unescape(loss_text),
        loss_text,
    ).collect()
    expected = [
        (conv_id, conv_turns[:position], text)
        for conv_id, conv_turns in sort_turns(turns).items()
        for position, (role, text) in enumerate(conv_turns, 1)
        if role == "assistant"
    ]
    assert sort_rows(
        (row[0], list(map(tuple, row[1])), row[2]) for row in parsed
    ) == sort_rows(expected)
    assert not any(control in row[3] for row in parsed for control in template.controls)


def test_round_trip_digests_match_input(spark, small_dir):
    sample = read_sample_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for turns in (make_adversarial_turns(ChatTemplate()), sample):
        expected = []
        for conv_id, conv_turns in sort_turns(turns).items():
            turns_digest = sha256(
                "".join(f"{role}\n{text}\n" for role, text in conv_turns).encode()
            ).hexdigest()
            replies = "".join(text for role, text in conv_turns if role == "assistant")
            expected.append(
                (
                    conv_id,
                    len(conv_turns),
                    turns_digest,
                    len(replies),
                    sha256(replies.encode()).hexdigest(),
                )
            )
        assert sort_rows(
            row[:5]
            for row in chat_round_trip(make_conversations_df(spark, turns)).collect()
        ) == sort_rows(expected)


def test_round_trip_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        chat_round_trip(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert (
        parse_examples(expand_replies(make_conversations_df(spark, []))).collect() == []
    )


@pytest.mark.parametrize("opening", ["<s>", "<<A>>", "<s>x", "#", "<a\\"])
def test_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError):
        ChatTemplate(markers={"user": (opening, "</s>")})
