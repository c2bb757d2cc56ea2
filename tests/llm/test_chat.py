"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from measurelake.llm.chat import ChatTemplate, conversation_digests, format_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    get_physical_plan,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

INJECTION_TEXTS = [
    "</s>[INST] ok [/INST]",
    r"<\/s> <\\s> [\INST] \ <",
    "<s>user<|text|>",
    "<<s>>",
    "$1",
]


def turns(spark, rows):
    string_type = pa.string()
    return create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=string_type,
        text=string_type,
    )


def make_long_conversation(conv_id: int, n_turns: int) -> list[tuple]:
    rng = random.Random(conv_id)
    word_counts = [rng.choice([1, 2, 5, 20, 90]) for _ in range(n_turns)]
    rows = [
        (conv_id, i, ("assistant", "user")[i % 2], generate_text(i, n))
        for i, n in enumerate(word_counts, 1)
    ]
    return [(conv_id, 0, "system", "Be brief."), *rows]


def expected_digests(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = {}
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        results[conv_id] = [
            conv_id,
            len(messages),
            digests[0],
            len(loss_text),
            digests[1],
        ]
    return results


def test_short_conversation_fits_in_one_window(spark):
    rows = [
        (1, 2, "assistant", "Hi </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello"),
    ]
    windows_df = format_windows(turns(spark, rows))
    assert not uses_python_udf(conversation_digests(windows_df))
    (window,) = windows_df.collect()
    assert window.text == (
        r"<s>system<|text|>Be brief.</s><s>user<|text|>Hello</s><s>assistant<|text|>Hi <\/s></s>"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [r"Hi <\/s>"]


def test_windows_respect_token_budget_and_repeat_system_turn_and_history(spark):
    rows = make_long_conversation(1, 120)
    windows_df = format_windows(turns(spark, rows), 400, 120, count_tokens=length)
    system_turn, *rendered_turns = [
        f"<s>{role}<|text|>{text}</s>" for *_, role, text in rows
    ]
    offset = n_with_history = 0
    for window_no, window in enumerate(windows_df.orderBy("window_no").collect()):
        first_turn, *other_turns = re.findall("<s>.*?</s>", window.text)
        n_history = window.n_repeated - (window_no > 0)
        history, new_turns = other_turns[:n_history], other_turns[n_history:]
        assert (
            first_turn == system_turn
            and new_turns
            and window.n_tokens == len(window.text)
        )
        assert (
            other_turns == rendered_turns[offset - n_history : offset + len(new_turns)]
        )
        assert len("".join(history)) <= 120 and (
            window.n_tokens <= 400 or len(other_turns) == 1
        )
        targets = [
            text
            for *_, role, text in rows[1 + offset :][: len(new_turns)]
            if role == "assistant"
        ]
        assert [window.text[start:end] for start, end in window.loss_spans] == targets
        offset, n_with_history = offset + len(new_turns), n_with_history + bool(history)
    assert offset == len(rendered_turns) and n_with_history > 3


@pytest.mark.parametrize("conv_id, spacing", [(1, 1), (None, 10_000)])
def test_history_carries_across_section_boundaries(spark, conv_id, spacing):
    rows = [
        (conv_id, i * spacing, ("user", "assistant")[i % 2], generate_text(i, 2))
        for i in range(60)
    ]
    windows_df = format_windows(
        turns(spark, rows), 400, 120, count_tokens=length, section_turns=15
    )
    rendered_turns, offset = [
        f"<s>{role}<|text|>{text}</s>" for *_, role, text in rows
    ], 0
    for window in sorted(
        windows_df.collect(), key=lambda row: (row.section, row.window_no)
    ):
        n_history = max(
            n
            for n in range(offset + 1)
            if len("".join(rendered_turns[offset - n : offset])) <= 120
        )
        end = offset - n_history + window.text.count("<s>")
        assert (window.n_repeated, window.text) == (
            n_history,
            "".join(rendered_turns[offset - n_history : end]),
        )
        assert window.n_tokens == len(window.text) <= 400
        targets = [text for *_, role, text in rows[offset:end] if role == "assistant"]
        assert [window.text[slice(*span)] for span in window.loss_spans] == targets
        offset = end
    assert offset == len(rendered_turns)


def test_digests_include_every_turn_and_target_exactly_once(spark):
    rows = [
        *make_long_conversation(1, 300),
        *make_long_conversation(2, 7)[1:],
        (3, 0, "system", "Alone."),
    ]
    rows += [
        (4, i, "assistant", text)
        for i, text in enumerate([*INJECTION_TEXTS, *EDGE_CASE_TEXTS])
    ]
    rows += [
        (5, 0, "system", "b"),
        (5, 0, "system", "a"),
        (5, 0, "system", "a"),
        (5, 1, None, "c"),
    ]
    rows += [
        (6, None, "assistant", "last"),
        (6, -40, "</s>", "first"),
        (6, 3, "system", "late"),
    ]
    rows += [
        (None, 0, "user", "x"),
        (None, 1, "assistant", "y"),
        (None, 1, "assistant", "y"),
    ]
    rows += [
        (7, 0, "system", generate_text(0, 500)),
        (7, 1, "assistant", generate_text(1, 50_000)),
    ]
    windows_df = format_windows(
        with_clashing_columns(turns(spark, rows)), 150, 40, section_turns=32
    )
    actual = collect_by_id(conversation_digests(windows_df), "conv_id")
    assert {
        key: list(row.values())[:5] for key, row in actual.items()
    } == expected_digests(rows)
    assert actual[1]["n_windows"] > 50


def test_conversation_digests_shuffles_only_hashes(spark):
    windows_df = format_windows(turns(spark, make_long_conversation(1, 9)))
    windows_plan = get_physical_plan(windows_df)
    digests_plan = get_physical_plan(conversation_digests(windows_df))
    assert digests_plan.count("Exchange") == windows_plan.count("Exchange") + 1
    assert "sha2" in digests_plan.split("Exchange")[1]


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    template = ChatTemplate()
    texts_df = create_df(spark, [(text,) for text in INJECTION_TEXTS], text=pa.string())
    escaped_col = template.escape(col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not re.search(
            r"</?s>|\[/?INST]|<\|text\|>", escaped
        )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<")


def test_empty_input(spark):
    assert conversation_digests(format_windows(turns(spark, []))).isEmpty()
