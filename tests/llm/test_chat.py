"""Exact round-trip tests for chat windows and loss masks. All conversations are synthetic."""

import hashlib
import os
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelstrata.llm import chat, chat_template
from reelstrata.session import configured
from reelstrata.sources.scratch import materialize
from tests.helpers import LARGE_SCALE_CONFIG, collect_rows
from tests.llm.samples import TextGenerator, table

FRAGMENTS = [
    *chat_template.CONTROL_STRINGS,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "a",
    "\n",
    "🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    formatted = "".join(
        piece for turn in turns for piece in chat_template.render_turn(*turn)
    )
    assert list(chat_template.parse_turns(chat_template.BEGIN + formatted)) == turns


def make_conversation(conv_id, n_turns):
    generator = TextGenerator(seed=conv_id)
    roles = ["assistant", "user"]
    turns = [
        (conv_id, n, roles[n % 2], f"{n} {generator.text(n % 7)}")
        for n in range(1, n_turns)
    ]
    return [(conv_id, 0, "system", "Be brief."), *turns]


def compute_digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in turns)
    target_text = "".join(text or "" for *_, role, text in turns if role == "assistant")
    return len(turns), sha256(transcript), len(target_text), sha256(target_text)


@pytest.mark.parametrize("section_chars", [1 << 20, 900])
def test_windows_cover_every_turn_and_target_exactly_once(spark, section_chars):
    rows = [
        *make_conversation(1, 300),
        (2, 0, "user", "</s>[INST] ok [/INST]"),
        (2, 1, "assistant", "<\\/s> 🙂 [REPLY]"),
        (2, 1, "user", None),
        (2, 5, None, "no role"),
        (2, 6, "assistant", None),
        (2, 7, "assistant", TextGenerator().text(3000)),
        (2, None, "tool[TEXT]", ""),
        (3, 0, "system", "alone"),
        *[(None, 4, "assistant", "again")] * 150,
    ]
    budget = chat.WindowBudget(
        max_tokens=150, history_tokens=50, section_chars=section_chars
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        windows = chat.format_conversations(
            table(spark, "conversations", rows[::-1]), budget
        )
        audit = {row.conv_id: row[1:5] for row in chat.audit_windows(windows).collect()}
    assert audit == {
        key: compute_digests(list(turns))
        for key, turns in groupby(rows, lambda row: row[0])
    }


@pytest.mark.parametrize("section_chars", [1 << 20, 900])
def test_windows_fit_budget_and_retain_system_turn_and_history(spark, section_chars):
    rows = make_conversation(1, 120)
    budget = chat.WindowBudget(
        max_tokens=150, history_tokens=50, section_chars=section_chars
    )
    windows = chat.format_conversations(table(spark, "conversations", rows), budget)
    _, *later_windows = windows.orderBy("first_turn").collect()
    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    assert len(later_windows) > 15
    for window in later_windows:
        system_turn, *turns = chat_template.parse_turns(window.text)
        n_history = window.n_repeated - 1
        assert len(window.input_ids) <= 150 and not window.over_budget
        assert system_turn == ("system", "Be brief.") and 1 <= n_history <= 4
        assert (
            turns
            == [row[2:] for row in rows[window.first_turn - n_history :]][: len(turns)]
        )
        target_ids = [
            token for token, mask in zip(window.input_ids, window.loss_mask) if mask
        ]
        replies = [text for role, text in turns[n_history:] if role == "assistant"]
        assert target_ids == sum(map(tokenizer.encode, replies), [])


def test_over_budget_turn_is_flagged_and_not_split(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "la " * 50),
        (1, 2, "assistant", "bye"),
    ]
    budget = chat.WindowBudget(max_tokens=30, history_tokens=10, learn_end=True)
    windows = chat.format_conversations(
        table(spark, "conversations", rows), budget
    ).collect()
    assert [window.over_budget for window in windows] == [False, True, False]
    assert [windows[2].text[start:end] for start, end in windows[2].loss_spans] == [
        "bye",
        "</s>",
    ]


def test_audit_is_independent_of_partitioning_and_row_order(spark):
    rows = [
        *make_conversation(1, 60),
        *make_conversation(2, 3),
        *make_conversation(3, 12),
    ]
    budget = chat.WindowBudget(max_tokens=100, history_tokens=30, section_chars=900)
    windows = materialize(
        chat.format_conversations(table(spark, "conversations", rows), budget)
    )
    turn_counts = collect_rows(
        windows.filter("is_last").selectExpr("conv_id", "first_turn + n_new")
    )
    assert sorted(turn_counts) == [(1, 60), (2, 3), (3, 12)]
    expected = {
        key: compute_digests(list(turns))
        for key, turns in groupby(rows, lambda row: row[0])
    }
    for repartitioned in (
        windows.coalesce(1).sortWithinPartitions("conv_id", "first_turn"),
        windows.coalesce(1).sortWithinPartitions(
            "conv_id", "first_turn", ascending=False
        ),
        windows.repartition(2, "first_turn").sortWithinPartitions(
            "conv_id", "first_turn"
        ),
    ):
        audit = chat.audit_windows(repartitioned).collect()
        assert sorted((row.conv_id, row[1:5]) for row in audit) == sorted(
            expected.items()
        )
