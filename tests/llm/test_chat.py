"""Tests for chat formatting. All conversations are synthetic."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartloom.llm import chat
from chartloom.llm.tokenization import DEFAULT_VOCABULARY
from chartloom.operators.sizing import HOT_GROUP_ROWS, SMALL_INPUT_BYTES
from chartloom.session import temporary_defaults

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(spark, rows, **limits):
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS ordinal", "2 AS tokens", "3 AS system"
    )
    windows = chat.format_conversations(
        turns, tokens=F.length(F.coalesce("text", F.lit(""))) + 5, **limits
    )
    parsed_columns = {
        "turns": chat.parse_turns(F.col("text")),
        "loss": chat.extract_loss_texts(F.col("text"), F.col("loss_spans")),
    }
    return (
        windows.withColumns(parsed_columns).orderBy("conv_id", "first_turn").collect()
    )


def test_windows_keep_system_turn_and_mask_loss_on_repeated_history(spark):
    texts = ["sssss", "u1___", "a1___", "u2___", "a2___", "u3___", "a3" * 30, "u4___"]
    roles = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(1, turn, roles[text[0]], text) for turn, text in enumerate(texts)]
    windows = collect_windows(
        spark, rows, budget=50, history_turns=2, history_tokens=15
    )
    assert [
        ([turn.text[:2] for turn in row.turns], row.loss, row.n_tokens, row.over_budget)
        for row in windows
    ] == [
        (["ss", "u1", "a1", "u2", "a2"], ["a1___", "a2___"], 50, False),
        (["ss", "a2", "u3"], [], 30, False),
        (["ss", "a3"], ["a3" * 30], 75, True),
        (["ss", "u4"], [], 20, False),
    ]
    assert (
        windows[3].text
        == "<|im_start|>system\nsssss<|im_end|>\n<|im_start|>user\nu4___<|im_end|>\n"
    )


@pytest.mark.parametrize(
    "settings", [{}, {SMALL_INPUT_BYTES: "0", HOT_GROUP_ROWS: "50"}]
)
def test_edge_case_conversations_round_trip(spark, monkeypatch, settings):
    monkeypatch.setattr(chat, "SECTION_TURNS", 16)
    rng = random.Random(0)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<",
        "|",
        "\\",
        "<\\|",
        "%0A",
        "\n",
        "🙂",
        "$1",
        "word ",
    ]
    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(40)]),
            rng.choice([None, *range(60)]),
            rng.choice(
                ["user", "assistant"] * 6 + ["system", None, "to\nol<|im_end|>%0A"]
            ),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
            ),
        )
        for _ in range(600)
    ]
    rows += rows[:20] + [(50, 0, "assistant", "long " * 100_000)]
    with temporary_defaults(spark, settings):
        windows = collect_windows(
            spark, rows, budget=120, history_turns=3, history_tokens=50
        )

    expected_turns = defaultdict(list)
    actual_turns = defaultdict(list)
    loss_texts = defaultdict(list)
    for _, role, text, conv_id in sorted(
        ((-1 if t is None else t, r or "", x or "", str(c)) for c, t, r, x in rows)
    ):
        expected_turns[conv_id].append((role, text))
    for row in windows:
        previous_turns, new_turns = (
            actual_turns[str(row.conv_id)],
            row.turns[row.n_repeated :],
        )
        system_turns = [
            turn
            for turn in previous_turns
            if turn.role == "system" and new_turns[0].role != "system"
        ][-1:]
        assert (
            row.turns[: row.n_repeated]
            == system_turns
            + previous_turns[len(previous_turns) - row.n_repeated + len(system_turns) :]
        )
        assert (row.first_turn, row.n_tokens) == (
            len(previous_turns) + 1,
            sum(len(turn.text) + 5 for turn in row.turns),
        )
        assert row.n_tokens <= 120 or (row.over_budget and len(new_turns) == 1)
        previous_turns += new_turns
        loss_texts[str(row.conv_id)] += row.loss
    assert actual_turns == expected_turns
    assert loss_texts == {
        conv_id: [text for role, text in turns if role == "assistant"]
        for conv_id, turns in expected_turns.items()
    }


def reference_windows(turns, budget, history_turns, history_tokens):
    """Yield (first new turn, repeated turn count, token count) for each window over (role, token count) pairs."""
    start = 0
    while start < len(turns):
        system_index = max(
            (i for i in range(start + 1) if turns[i][0] == "system"), default=-1
        )
        system_tokens = [turns[system_index][1]] if 0 <= system_index < start else []
        history = [
            tokens
            for _, tokens in turns[max(system_index + 1, start - history_turns) : start]
        ]
        while history and sum(history) > min(
            history_tokens, budget - sum(system_tokens) - turns[start][1]
        ):
            history.pop(0)
        end = start + 1
        total = sum(system_tokens + history) + turns[start][1]
        while end < len(turns) and total + turns[end][1] <= budget:
            end, total = end + 1, total + turns[end][1]
        yield start + 1, len(system_tokens + history), total
        start = end


@pytest.mark.parametrize("budget", [60, 32_000])
def test_windows_match_greedy_reference_across_section_boundaries(
    spark, monkeypatch, budget
):
    monkeypatch.setattr(chat, "SECTION_TURNS", 16)
    rng = random.Random(0)
    roles = ["user", "assistant"] * 20 + ["system"]
    conversations = {
        num_turns: [
            (
                rng.choice(roles),
                rng.choice([5, 5, 5, 6, 9, 14, 70][: 3 + num_turns % 7]),
            )
            for _ in range(num_turns)
        ]
        for num_turns in (1, 15, 16, 17, 31, 32, 33, 35, 49, 65, 81, 700, 1000)
    }
    rows = [
        (conv_id, turn, role, "x" * (tokens - 5))
        for conv_id in conversations
        for turn, (role, tokens) in enumerate(conversations[conv_id])
    ]
    limits = {"budget": budget, "history_turns": 2, "history_tokens": 15}
    actual = [
        (row.conv_id, row.first_turn, row.n_repeated, row.n_tokens)
        for row in collect_windows(spark, rows, **limits)
    ]
    assert actual == [
        (conv_id, *window)
        for conv_id in conversations
        for window in reference_windows(conversations[conv_id], **limits)
    ]


def test_token_estimate_is_upper_bound_for_real_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    windows = chat.format_conversations(
        spark.read.parquet(str(data_dir / "sf0.01/conversations.parquet"))
    ).collect()
    assert windows and all(
        len(tokenizer.encode(window.text)) <= window.n_tokens for window in windows
    )


def test_handles_empty_input_and_plan_has_no_python_udfs(spark, data_dir):
    assert collect_windows(spark, []) == []
    windows = chat.format_conversations(
        spark.read.parquet(str(data_dir / "sf0.001" / "conversations.parquet"))
    )
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
