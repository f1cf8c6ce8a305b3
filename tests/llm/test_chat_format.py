"""Tests for chat formatting. All conversation turns are synthetic."""

from dataclasses import replace
from hashlib import sha256

import pytest

from meterloom.llm import jobs
from meterloom.llm.chat_digest import compute_conversation_digests
from meterloom.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    START_STATE,
    Role,
    Template,
    format_turns,
    validate_conversations,
)
from tests.event_log import measure_io
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_segments_and_loss_mask_follow_template(spark):
    template = Template(
        roles={
            "user": Role("<u>", "</u>"),
            "bot": Role("<b>", "</b>", learn_text=True, learn_close=True),
        },
        transitions={START_STATE: ("user",), "user": ("bot",)},
        final=("bot",),
    )
    turns = with_conflicting_columns(
        table(spark, "conversations", [(1, 5, "bot", r"a\b"), (1, 2, "user", "x</u>")])
    )
    assert format_turns(turns, template).orderBy("position").collect() == [
        (
            1,
            1,
            "user",
            True,
            [("<u>", False), (r"x<\/u>", False), ("</u>", False)],
            False,
        ),
        (1, 2, "bot", True, [("<b>", False), (r"a\\b", True), ("</b>", True)], True),
    ]


def test_validation_reports_first_invalid_transition(spark):
    conversations = [
        "system user assistant",
        "user assistant user",
        "assistant",
        "user user assistant",
        "user tool",
    ]
    rows = [
        (conv, turn, role, "")
        for conv, roles in enumerate(conversations)
        for turn, role in enumerate(roles.split())
    ]
    results = validate_conversations(format_turns(table(spark, "conversations", rows)))
    assert sorted(results.collect()) == [
        (0, None, True),
        (1, None, False),
        (2, 1, False),
        (3, 2, False),
        (4, 2, False),
    ]


def test_state_is_preserved_across_blocks_of_long_conversation(spark):
    rows = [
        (1, (n - 9) * 3_333, ("user", "assistant")[n % 2], "") for n in range(40)
    ] + [(1, None, "assistant", "")]
    formatted = format_turns(table(spark, "conversations", rows)).orderBy("position")
    assert formatted.select("position", "in_order").collect() == [
        (n, n <= 40) for n in range(1, 42)
    ]


def test_arbitrary_text_and_roles_round_trip(spark, corpus_dir, rng):
    fragments = [
        *INSTRUCTION_TEMPLATE.control_strings,
        *"\\<>[]/\n",
        "INST]",
        "/s>",
        "<SYS>>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=8)) for _ in range(300)),
    ]
    roles = ["user", "assistant", "system", None, "tool[/ROLE]\\"]
    rows = [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:20]
    digests = jobs.chat_digests(spark, corpus_dir(conversations=rows)).collect()
    assert len(digests) == 4
    for digest in digests:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for conv, turn, role, text in rows
            if conv == digest[0]
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        assert digest[1:5] == (len(turns), hashes[0], len(assistant_text), hashes[1])


def test_digests_are_independent_of_partitioning(spark, rng):
    steps = {None: 1, 1: 1, 2: 4_000}
    rows = [
        (conv, turn * step, rng.choice(["user", "assistant"]), generate_text(rng, 5))
        for conv, step in steps.items()
        for turn in range(12)
    ]
    formatted = format_turns(
        table(spark, "conversations", [*rows, (3, 0, "user", None)])
    )
    expected = set(
        compute_conversation_digests(
            formatted.coalesce(1).sortWithinPartitions("conv_id", "position")
        ).collect()
    )
    assert len(expected) == 4
    assert (
        set(compute_conversation_digests(formatted.repartition(5)).collect())
        == expected
    )
    assert (
        set(compute_conversation_digests(formatted, stretch_chars=100).collect())
        == expected
    )


def test_turns_are_shuffled_once(spark, corpus_dir, as_if_large, tmp_path):
    rows = [
        (conv, turn, ("user", "assistant")[turn % 2], "hello")
        for conv in range(20)
        for turn in range(100)
    ]
    data_dir = corpus_dir(conversations=rows)
    assert measure_io(
        spark, tmp_path, lambda: jobs.chat_digests(spark, data_dir).collect()
    ).shuffled < 1.1 * len(rows)


@pytest.mark.parametrize("reserved", ["INST", "]x", "\\n", "#"])
def test_rejects_ambiguous_markers(reserved):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, reserved=(reserved,))
