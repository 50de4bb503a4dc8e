"""Chat template: turn markers and escaping of control strings in message text."""

import re
from collections.abc import Iterator

BEGIN, END = "<s>", "</s>"
SYSTEM, ASSISTANT = "system", "assistant"

# Opening and closing markers for each role.
_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", END),
}
# For any other role, the role name is written between `_ROLE` and `_TEXT`.
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"

_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _ROLE_MARKERS.items()
}
CONTROL_STRINGS = (BEGIN, *sum(_ROLE_MARKERS.values(), ()), _ROLE, _TEXT, _ROLE_END)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?=\\*(?:{_CONTROL_SUFFIXES}))")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\(?=\\*(?:{_CONTROL_SUFFIXES}))")


def escape(text: str) -> str:
    """Escape control strings by inserting a backslash after the opening bracket.

    Already escaped control strings get one more backslash, so `unescape` can restore any input.
    """
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse `escape` and return the original text."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opening, closing = _ROLE_MARKERS.get(role) or (
        f"{_ROLE}{escape(role)}{_TEXT}",
        _ROLE_END,
    )
    return opening, escape(text), closing


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted string."""
    pieces = _CONTROL_PATTERN.split(formatted_text)
    for before, marker, after in zip(pieces[::2], pieces[1::2], pieces[2::2]):
        if marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[marker], unescape(after)
        elif marker == _TEXT:
            yield unescape(before), unescape(after)
