"""Tests for chat formatting, using string concatenation as a reference and round trips. All data is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from pledgecast.llm.chat import ChatTemplate, digest_conversations, format_conversations
from tests.llm import corpus
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_records,
    collect_sorted_rows,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[TURN]", "[SAYS]", "</s>", reserved=("##",), trained_roles=("assistant", "tool")
)


def expected_digests(rows, trained_roles=("assistant",)):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        trained_text = "".join(
            text for *_, role, text in sorted(turns) if role in trained_roles
        )
        full_hash, trained_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, trained_text)
        )
        yield conv_id, len(turns), full_hash, len(trained_text), trained_hash


def test_formats_conversation_with_markers_escaping_and_loss_mask(spark):
    turns_df = corpus.table(
        spark,
        [(7, 1, "assistant", "é\\</s>"), (7, 0, "user", "🎸<|im_end|>")],
        TURNS_SCHEMA,
    )
    (actual,) = collect_records(format_conversations(turns_df))
    assert actual["text"] == (
        r"<|im_start|>user<|im_sep|>🎸<\|im_end|><|im_end|><|im_start|>assistant<|im_sep|>é\\<\/s><|im_end|>"
    )
    assert [
        actual["text"][span["start"] : span["end"]] for span in actual["loss_spans"]
    ] == [r"é\\<\/s>"]
    assert (
        actual["conv_id"],
        actual["part"],
        actual["n_turns"],
        actual["complete"],
    ) == (7, 0, 2, True)
    assert (
        len(
            re.findall(
                r"\bExchange ",
                get_physical_plan(digest_conversations(format_conversations(turns_df))),
            )
        )
        == 1
    )


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_escaping_prevents_control_token_injection(spark, as_if_large, template):
    rng = random.Random(6)
    control_tokens = [*template.markers, *template.reserved]
    fragments = [
        *control_tokens,
        *(token[:4] for token in control_tokens),
        *(token[4:] for token in control_tokens),
        *"\\\\<#\n\0é🎸$",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            n // 10,
            n % 10,
            rng.choice(["user", "assistant", "tool", make_fuzz_text()]),
            make_fuzz_text(),
        )
        for n in range(1000)
    ]
    formatted_df = format_conversations(
        corpus.table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA), template
    )
    for row in collect_records(formatted_df):
        assert [row["text"].count(token) for token in control_tokens] == [10] * 3 + [
            0
        ] * len(template.reserved)
    digests_df = digest_conversations(formatted_df, template).drop("formatted_chars")
    assert collect_sorted_rows(digests_df) == sort_rows(
        expected_digests(rows, template.trained_roles)
    )


def test_splits_large_conversation_into_parts_losslessly(spark, as_if_large):
    rows = [
        (n % 3 and n, n // 30, ["user", "assistant"][n % 2], f"turn é {n}")
        for n in range(900)
    ]
    turns_df = corpus.table(spark, rows, TURNS_SCHEMA)
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, part_bytes=500)
    parts = sorted(
        (row["part"], row["text"])
        for row in collect_records(split_df)
        if not row["complete"]
    )
    assert len(parts) > 20 and max(len(text) for _, text in parts) < 600
    assert (
        "".join(text for _, text in parts)
        == unsplit_df.filter("conv_id = 0").first().text
    )
    assert collect_sorted_rows(digest_conversations(split_df)) == collect_sorted_rows(
        digest_conversations(unsplit_df)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 0, "assistant", ""),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
    ]
    rows += [(None, 0, "user", "no id"), (None, -1, "assistant", None), (0, 0, "", "")]
    rows += [(3, 0, "assistant", "long é " * 400_000), (3, 1, "user", "after")]
    formatted_df = format_conversations(
        corpus.with_clashing_columns(corpus.table(spark, rows, TURNS_SCHEMA))
    )
    assert collect_sorted_rows(
        digest_conversations(formatted_df).drop("formatted_chars")
    ) == sort_rows(expected_digests(rows))
    assert (
        digest_conversations(
            format_conversations(corpus.table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "\n", "<c>"), ("<a>", "<\\b>", "<c>"), ("<a>", "<b>", "###")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
