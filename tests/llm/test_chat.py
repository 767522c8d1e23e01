"""Tests for chat event replay and template rendering. All conversations are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from offerhouse.llm.chat import (
    ChatTemplate,
    replay_events,
    extract_masked_text,
    parse_turns,
    render_conversations,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_df, with_conflicting_columns

NUMBER, TEXT = pa.int64(), pa.string()


def make_events_df(spark, events):
    types = {"conv_id": NUMBER, "seq": NUMBER, "turn": NUMBER}
    return make_df(spark, events, **types, kind=TEXT, role=TEXT, text=TEXT)


def make_messages_df(spark, turns):
    return make_df(spark, turns, conv_id=NUMBER, turn=NUMBER, role=TEXT, text=TEXT)


def test_replays_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 1, 0, "message", "user", "helo"),
        (1, 2, 1, "message", "assistant", None),
        (1, 3, 1, "delta", None, "wh"),
        (1, 4, 1, "delta", None, "at?"),
        (1, 5, 0, "edit", None, "hello"),
        (1, 6, 1, "regenerate", None, ""),
        *[(1, 7, 1, "delta", None, "ha")] * 2,
        (1, 10, 1, "delta", None, "ha"),
        (1, 11, 2, "message", "user", "oops"),
        (1, 12, 2, "delete", None, None),
        (1, 13, 2, "delta", None, "too late"),
        (1, 14, 1, "rating", "judge", "good"),
        (1, 15, 1, None, None, "no kind"),
        (2, 1, 0, "delete", "user", None),
        (2, 2, 0, "edit", None, "back"),
        (3, 1, 0, "delta", None, "b"),
        (3, 1, 0, "delta", None, "a"),
        (3, 1, 0, "message", "user", "tie:"),
        (None, None, None, "delta", None, "first "),
        (None, 1, None, "delta", None, "second"),
    ]
    assert_rows_equal(
        replay_events(
            with_conflicting_columns(
                make_events_df(spark, Random(1).sample(events, len(events))), "restart"
            )
        ),
        [
            (1, 0, "user", "hello"),
            (1, 1, "assistant", "haha"),
            (2, 0, "user", "back"),
            (3, 0, "user", "tie:ab"),
            (None, None, "", "first second"),
        ],
    )


def test_loss_mask_covers_only_assistant_text(spark):
    turns = [
        (1, None, None, None),
        (1, 0, "user", "é ### x"),
        (1, 1, "assistant", "a</turn>\\"),
    ]
    (row,) = render_conversations(
        with_conflicting_columns(make_messages_df(spark, turns))
    ).collect()
    assert row.formatted.splitlines() == [
        r"### user: é \1x</turn>",
        r"### assistant: a\2\0</turn>",
        "### : </turn>",
    ]
    assert [row.formatted.encode()[start:stop] for start, stop in row.loss_mask] == [
        b"a\\2\\0"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>")]
)
def test_adversarial_text_round_trips_without_turn_injection(spark, template):
    rng = Random(3)
    markers = [template.start, template.separator, template.end]
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *"\\\\0123#\né😀",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    messages = [
        (
            rng.choice(["assistant", "user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(600)
    ]
    edge_cases = [*EDGE_CASE_TEXTS, "long " * 200_000, "twice", "twice"]
    messages += [("assistant", text or "") for text in edge_cases]
    turns = sorted((n // 20, n // 2, *turn) for n, turn in enumerate(messages))
    rendered_df = render_conversations(make_messages_df(spark, turns), template)
    text = col("formatted")
    parsed_df = rendered_df.select(
        "conv_id",
        parse_turns(text, template),
        extract_masked_text(text, col("loss_mask"), template),
    )
    for conv_id, parsed_turns, masked_text in parsed_df.collect():
        expected_turns = [turn[2:] for turn in turns if turn[0] == conv_id]
        assert list(map(tuple, parsed_turns)) == expected_turns
        assert masked_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_concatenated_parts_match_full_conversation(spark):
    turns_df = make_messages_df(spark, [(1, n, "assistant", str(n)) for n in range(25)])
    parts = collect_rows(
        render_conversations(turns_df, turns_per_row=10), "part", "formatted"
    )
    assert (
        len(parts) == 3
        and "".join(text for _, text in parts)
        == render_conversations(turns_df).first().formatted
    )


def test_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    render_conversations(
        replay_events(make_events_df(spark, [(1, 1, 1, "message", "user", "hi")]))
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert render_conversations(replay_events(make_events_df(spark, []))).isEmpty()


@pytest.mark.parametrize("end", ["", "###", "a\\b", "1>"])
def test_rejects_markers_that_allow_injection(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
