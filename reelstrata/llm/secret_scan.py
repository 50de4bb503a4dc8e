"""Detect and redact secrets in a single pass over the text, with no shuffle.

An Aho-Corasick prefilter finds the triggers of all rules at once. Each rule's regular expression
runs only at its own triggers, and matches must then pass the rule's checksum or length validation.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, concat_ws, transform

from reelstrata.llm.secret_rules import RULES, Rule
from reelstrata.llm.tasks import apply_chunked_udf

PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_HEX_MASK_TABLE = bytes(
    ord("0" if chr(byte) in "0123456789abcdef" else "?") for byte in range(256)
)


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (`kind`, `start`, `end`) spans.

    Offsets are 0-based code point positions, and `end` is exclusive. Spans are sorted by start,
    then by rule order; spans of different kinds may overlap. Null text yields no spans, and
    duplicate rows are preserved.
    """
    scanner = _SecretScanner(rules)

    def scan(chunk: pa.RecordBatch) -> pa.Array:
        return pa.array(
            [scanner.spans(text or "") for text in chunk["text"].to_pylist()],
            _SPANS_TYPE,
        )

    schema = "array<struct<kind: string, start: long, end: long>>"
    spans = apply_chunked_udf(scan, schema, text=col("text"))
    return documents.select("doc_id", spans.alias("secrets"))


def redact_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace secrets in `text` with `PLACEHOLDER`, merging overlapping or adjacent spans.

    If `n_chars` exists, it is recomputed for redacted rows. Other rows are unchanged.
    """
    scanner = _SecretScanner(rules)

    def redact(chunk: pa.RecordBatch) -> pa.Array:
        texts = chunk["text"].to_pylist()
        return pa.array([scanner.redacted(text or "") for text in texts], pa.string())

    redacted = apply_chunked_udf(redact, "string", text=col("text"))
    updates = {"text": redacted, "n_chars": F.length(redacted)}
    return documents.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in documents.columns
        }
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


class _RulePrefilter:
    """An Aho-Corasick automaton that matches the triggers of multiple rules."""

    def __init__(self, triggers_by_rule: Sequence[Sequence[str]]):
        rules_by_trigger = defaultdict(list)
        for rule_index, triggers in enumerate(triggers_by_rule):
            for trigger in triggers:
                rules_by_trigger[trigger].append(rule_index)
        self._automaton = ahocorasick.Automaton()
        for trigger, rule_indices in rules_by_trigger.items():
            self._automaton.add_word(trigger, (len(trigger), rule_indices))
        self._automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each trigger match."""
        for end_index, (length, rule_indices) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            for rule_index in rule_indices:
                yield end_index + 1 - length, rule_index


class _SecretScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = _RulePrefilter([rule.keywords for rule in rules])
        # The leading ? anchors a shape to the start of a hex run, so a long run matches only once.
        self._shapes = _RulePrefilter(
            [[f"?{shape}" for shape in rule.shapes] for rule in rules]
        )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        # Encode one byte per code point so that offsets from both prefilters match the input text.
        ascii_bytes = text.encode("ascii", "replace")
        hits = {
            *self._keywords.hits(ascii_bytes.lower().decode()),
            *self._shapes.hits("?" + ascii_bytes.translate(_HEX_MASK_TABLE).decode()),
        }
        spans, last_match_end = [], [0] * len(self._rules)
        for start, rule_index in sorted(hits):
            if start >= last_match_end[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                last_match_end[rule_index] = match.end()
                if self._rules[rule_index].is_valid(match):
                    spans.append((self._rules[rule_index].kind, start, match.end()))
        return spans

    def redacted(self, text: str) -> str | None:
        """Return the redacted text, or None if it has no secrets, to avoid serializing it again."""
        segments, position = [], 0
        for _, start, end in self.spans(text):
            if start > position or not segments:
                segments.append(text[position:start])
            position = max(position, end)
        return PLACEHOLDER.join([*segments, text[position:]]) if segments else None
