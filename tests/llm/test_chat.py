"""Tests for prefix-target expansion of conversations. All turns are synthetic."""

import hashlib
import random
from collections import Counter

import pytest

from holdfast.llm import chat, reports
from holdfast.session import create_local_dataframe
from tests.llm.corpora import collect_multiset, with_colliding_columns


def create_turns_df(spark, rows):
    return with_colliding_columns(
        create_local_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_all_prior_turns(spark):
    rows = [
        (1, 3, "assistant", "a<b"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "</turn>"),
        (1, 4, "user", "bye"),
    ]
    first_example = "<turn>user<say>😀</turn>\n<turn>assistant<say><\\/turn></turn>\n"
    second_example = first_example + "<turn>assistant<say>a<b</turn>\n"
    assert sorted(
        chat.build_prefix_examples(create_turns_df(spark, rows)).collect()
    ) == [
        (1, 2, False, 0, first_example, 44, 52),
        (1, 3, False, 0, second_example, 80, 83),
        (1, 4, True, 0, second_example + "<turn>user<say>bye</turn>\n", None, None),
    ]


def test_content_with_template_delimiters_round_trips(spark):
    rng = random.Random(7)
    fragments = [
        "<",
        "\\",
        "/",
        ">",
        "turn>",
        "say>",
        "<turn>",
        "<say>",
        "</turn>",
        "<\\turn>",
        "\n",
        "$1",
        "é😀",
        " ",
    ]

    def random_content() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = [
        [
            (rng.choice(["assistant", random_content()]), random_content())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    conversations.append(
        [("user", "long " * 100_000), ("assistant", "<" + "\\" * 50_000 + "say>")]
    )
    conversations.append(
        [(rng.choice(["assistant", "user"]), random_content()) for _ in range(600)]
    )
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    report = sorted(
        reports.formatted_conversations(create_turns_df(spark, rows)).collect()
    )
    for row, turns in zip(report, conversations, strict=True):
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            sha256(transcript),
            len(replies),
            sha256(replies),
        )


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "assistant", None),
        (None, None, None, "a"),
        (None, 1, "user", "b"),
    ]
    last_example_df = chat.build_prefix_examples(create_turns_df(spark, rows)).filter(
        "is_last"
    )
    assert last_example_df.select("conv_id", chat.parse_turns("text")).collect() == [
        (None, [("", "a"), ("assistant", ""), ("user", "b"), ("user", "b")])
    ]
    assert chat.build_prefix_examples(create_turns_df(spark, [])).isEmpty()


def reference_parts(conv_id, turns, turns_per_part):
    formatted_turns = [f"<turn>{role}<say>{text}</turn>\n" for role, text in turns]
    for n_turns, (role, reply) in enumerate(turns, 1):
        if role != "assistant" and n_turns < len(turns):
            continue
        for part, first_turn in enumerate(range(0, n_turns, turns_per_part)):
            text = "".join(
                formatted_turns[:n_turns][first_turn : first_turn + turns_per_part]
            )
            end = len(text) - len("</turn>\n")
            has_target = role == "assistant" and first_turn + turns_per_part >= n_turns
            span = (end - len(reply), end) if has_target else (None, None)
            yield conv_id, n_turns, n_turns == len(turns), part, text, *span


@pytest.mark.parametrize(
    ("session", "turns_per_part"), [("spark", 1), ("spark", 256), ("cramped_spark", 4)]
)
def test_splits_long_conversations_into_bounded_parts_without_python_udfs(
    request, capsys, session, turns_per_part
):
    turn_counts = {1: 41, 2: 3, 3: 4, 4: 5, 5: 8, None: 10}
    conversations = {
        conv_id: [(("user", "assistant")[n % 2], f"turn {n}") for n in range(n_turns)]
        for conv_id, n_turns in turn_counts.items()
    }
    rows = [
        (conv_id, n * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conversations[6] = [("assistant", "again")] * 13
    rows += [(6, 0, *turn) for turn in conversations[6]]
    random.Random(3).shuffle(rows)

    parts_df = chat.build_prefix_examples(
        create_turns_df(request.getfixturevalue(session), rows), turns_per_part
    )
    assert collect_multiset(parts_df) == Counter(
        row
        for conversation in conversations.items()
        for row in reference_parts(*conversation, turns_per_part)
    )
    parts_df.explain()
    assert "Python" not in capsys.readouterr().out
