"""Format conversations into training windows that fit a token budget.

A window contains the conversation's system turn, some history turns and then as many new turns as
fit, computed from prefix sums of their token counts. The loss mask covers only new assistant turns,
so each contributes to the loss once, however often it is repeated as history.

Turns are shuffled once and tokenized once. A very long conversation is first split into sections
that run in separate tasks, each with the history it needs from the previous section.
"""

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from reelstrata.llm import chat_template as template
from reelstrata.llm.corpus import null_safe_key
from reelstrata.llm.tasks import Batches, share
from reelstrata.operators.running import with_preceding, with_range_blocks
from reelstrata.sources.scratch import materialize

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "n_new": pa.int32(),
        "is_last": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
# Each row is either a conversation's completed `audit` or a window to be audited after the shuffle.
_PARTIAL_AUDIT_SCHEMA = pa.schema(
    [
        *map(
            _WINDOW_SCHEMA.field,
            ["conv_id", "first_turn", "n_repeated", "text", "loss_spans"],
        ),
        ("n_tokens", pa.int32()),
        ("audit", pa.struct(_DIGEST_SCHEMA)),
    ]
)
_ROWS_PER_BATCH = 256
# SentencePiece's maximum piece length.
_MAX_TOKEN_CHARS = 16


@dataclass(frozen=True)
class WindowBudget:
    """Size limits and loss settings for training windows.

    Attributes:
        max_tokens: Maximum tokens per window, including markers.
        history_tokens: Maximum tokens of earlier turns repeated in a window.
        section_chars: Approximate number of characters of a conversation that one task processes.
            A window never spans two sections.
        learn_end: Whether the loss mask also covers the end marker of an assistant turn.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    section_chars: int = 1 << 20
    learn_end: bool = False


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build the training windows for all conversations.

    Turns are ordered by `turn`, nulls last, then by role and text; duplicate rows count as separate
    turns. A null text or role is treated as empty, and rows with a null `conv_id` form one
    conversation. The system turn is the first turn, if it has that role. Turns are never truncated:
    one that does not fit with the system turn gets its own window, flagged `over_budget`.

    Args:
        turns: DataFrame with `conv_id`, `turn`, `role` and `text`.
        budget: Window size limits.
        tokenizer_path: Path to a SentencePiece model, needed only on the driver. Defaults to
            `piece_bpe_32k.model` in the directory set by `TOKENIZER_DIR`.

    Returns:
        One row per window with `conv_id`; `first_turn`, the zero-based index of its first new turn;
        `n_repeated` and `n_new`, its counts of context turns and new turns; `is_last`, whether it
        ends the conversation; `text` with its `loss_spans` in code points; `input_ids` with their
        `loss_mask`; and `over_budget`.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    broadcast_model = share(turns.sparkSession, Path(path).read_bytes())

    def pack_windows(rows: Iterator[dict]) -> Iterator[dict]:
        packer = _WindowPacker(
            SentencePieceProcessor(model_proto=broadcast_model.value), budget
        )
        for _, section in groupby(rows, itemgetter("conv_id", "section")):
            yield from packer.windows(list(section))

    sections = (
        _split_into_sections(turns, budget)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "place", "order")
        .select(
            "conv_id",
            "section",
            "place",
            "is_new",
            "may_end",
            "order.role",
            "order.text",
        )
    )
    return _map_rows(sections, pack_windows, _WINDOW_SCHEMA)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows' text to verify that no data was lost.

    Returns `conv_id`; `n_turns` and `turns_sha256`, a digest of the newline-terminated roles and
    texts; `loss_chars` and `loss_sha256` of the unescaped text covered by the loss mask; and the
    totals `formatted_chars`, `n_windows` and `n_tokens`.

    Windows may be in any order. A conversation whose windows are already contiguous is audited
    map-side, so only its digests are shuffled. A digest requires ordered input, so any other
    conversation is streamed through a single task, which keeps one batch in memory at a time.
    """

    def partial_audit(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            buffer = list(islice(group, _ROWS_PER_BATCH))
            if _is_complete_conversation(buffer):
                buffer = [
                    {"conv_id": conv_id, "audit": _audit_conversation(conv_id, buffer)}
                ]
            yield from chain(buffer, group)

    def finalize_audit(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, audit), group in groupby(rows, itemgetter("conv_id", "audit")):
            yield audit or _audit_conversation(conv_id, group)

    counted = windows.withColumn("n_tokens", size("input_ids")).drop(
        "input_ids", "loss_mask"
    )
    partial = _map_rows(counted.drop("audit"), partial_audit, _PARTIAL_AUDIT_SCHEMA)
    shuffled = partial.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_rows(shuffled, finalize_audit, _DIGEST_SCHEMA)


def _split_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a `section`, and copy it into later sections that may need it as context.

    Copies have `is_new` set to false. The turn index `place` is precomputed only for conversations
    longer than a section. A section ends its conversation if its last turn has `may_end` set.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    order = struct(col("turn").isNull().alias("unnumbered"), "turn", role, text)
    n_chars = (length(role) + length(text) + _MAX_TOKEN_CHARS).cast("long")
    turns = turns.withColumn("conv_id", col("conv_id").cast("long")).select(
        "conv_id",
        null_safe_key("conv_id").alias("key"),
        order.alias("order"),
        n_chars.alias("n_chars"),
    )
    sizes = turns.groupBy("key").agg(F.sum("n_chars").alias("size"))
    oversized = materialize(
        sizes.where(col("size") > budget.section_chars).select("key")
    )
    defaults = {
        "section": lit(0),
        "place": lit(0),
        "is_new": lit(True),
        "may_end": lit(True),
    }
    unsplit = (
        turns.join(oversized, "key", "left_anti")
        .select("conv_id", "order")
        .withColumns(defaults)
    )
    if oversized.isEmpty():
        return unsplit

    # Add a tiebreaker so that a run of duplicate rows can also be split across sections.
    split = turns.join(oversized, "key", "left_semi").withColumn(
        "tie", monotonically_increasing_id()
    )
    split = with_range_blocks(materialize(split), ["key", "order", "tie"])
    sums = {"chars": col("n_chars"), "turns": lit(1)}
    split = with_preceding(split, ["key"], ["order", "tie"], sums)

    offset = col("chars_before")
    turn_index = col("turns_before")
    is_system = (turn_index == 0) & (col("order.role") == template.SYSTEM)
    context_end = offset + budget.history_tokens * _MAX_TOKEN_CHARS
    context_end = when(is_system, col("chars_total")).otherwise(context_end)
    first_section, last_section = (
        floor(n / budget.section_chars) for n in (offset, context_end)
    )
    split = split.withColumn("section", explode(sequence(first_section, last_section)))
    is_new = col("section") == first_section
    is_final = turn_index + 1 == col("turns_total")
    return unsplit.union(
        split.select("conv_id", "order", "section", turn_index, is_new, is_final)
    )


@dataclass(frozen=True)
class _Turn:
    """A turn's opening marker, text and closing marker, as strings (`pieces`) and token `ids`."""

    role: str
    pieces: tuple[str, str, str]
    ids: list[list[int]]


class _WindowPacker:
    def __init__(self, tokenizer: SentencePieceProcessor, budget: WindowBudget):
        self._tokenizer, self._budget = tokenizer, budget

    def windows(self, rows: list[dict]) -> Iterator[dict]:
        """Yield the windows for one section. Any context-only turns must come first in `rows`."""
        turns = [self._encode(row["role"], row["text"]) for row in rows]
        offsets = list(
            accumulate((sum(map(len, turn.ids)) for turn in turns), initial=0)
        )
        n_system = int(rows[0]["place"] == 0 and rows[0]["role"] == template.SYSTEM)
        first_new = start = sum(not row["is_new"] for row in rows)
        while start < len(turns):
            n_retained = min(n_system, start)
            capacity = self._budget.max_tokens - 1 - offsets[n_retained]
            # The first new turn has priority over history; the system turn stays with the next one.
            min_stop = min(max(start, n_system) + 1, len(turns))
            max_history = min(
                self._budget.history_tokens,
                capacity - (offsets[min_stop] - offsets[start]),
            )
            history_start = bisect_left(
                offsets, offsets[start] - max_history, n_retained, start
            )
            stop = max(
                bisect_right(offsets, offsets[history_start] + capacity) - 1, min_stop
            )
            window = self._render(
                turns[:n_retained] + turns[history_start:start], turns[start:stop]
            )
            yield {
                "conv_id": rows[0]["conv_id"],
                "first_turn": rows[first_new]["place"] + start - first_new,
                "is_last": stop == len(turns) and rows[-1]["may_end"],
                **window,
            }
            start = stop

    def _encode(self, role: str, text: str) -> _Turn:
        pieces = template.render_turn(role, text)
        tokenizer = self._tokenizer
        ids = [
            [tokenizer.eos_id()] if p == template.END else tokenizer.encode(p)
            for p in pieces
        ]
        return _Turn(role, pieces, ids)

    def _render(self, context_turns: list[_Turn], new_turns: list[_Turn]) -> dict:
        text = template.BEGIN
        spans = []
        input_ids = [self._tokenizer.bos_id()]
        mask = [False]
        for index, turn in enumerate(context_turns + new_turns):
            is_target = index >= len(context_turns) and turn.role == template.ASSISTANT
            piece_mask = (False, is_target, is_target and self._budget.learn_end)
            for piece, ids, in_loss in zip(turn.pieces, turn.ids, piece_mask):
                if in_loss:
                    spans.append((len(text), len(text) + len(piece)))
                text += piece
                input_ids += ids
                mask += [in_loss] * len(ids)
        return {
            "n_repeated": len(context_turns),
            "n_new": len(new_turns),
            "text": text,
            "loss_spans": spans,
            "input_ids": input_ids,
            "loss_mask": mask,
            "over_budget": len(input_ids) > self._budget.max_tokens,
        }


def _is_complete_conversation(windows: list[dict]) -> bool:
    """Return whether the windows cover a conversation from first turn to last without gaps."""
    starts = accumulate((window["n_new"] for window in windows), initial=0)
    return windows[-1]["is_last"] and all(
        w["first_turn"] == n for w, n in zip(windows, starts)
    )


def _audit_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_windows", "n_tokens"), 0
    )
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        for role, text in islice(
            template.parse_turns(window["text"]), window["n_repeated"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
        counts["n_tokens"] += window["n_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through `transform`, converting from and to Arrow batches."""

    def map_batches(batches: Batches) -> Batches:
        output_rows = transform(row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
