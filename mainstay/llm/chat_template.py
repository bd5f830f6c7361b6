"""A reversible chat template: rendered turns can be parsed back losslessly, regardless of their content."""

import re
from collections.abc import Iterator

BOS_MARKER = "<s>\n"
# Opening and closing markers for the standard roles. Any other role name is written after [ROLE].
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
ROLE_END = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_MARKER.strip(),
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE,
    SAYS,
    ROLE_END,
)

_CONTROL_LOOKALIKE_PATTERN = "|".join(
    rf"{re.escape(marker[0])}\\*{re.escape(marker[1:])}" for marker in CONTROL_STRINGS
)
_ESCAPABLE = re.compile(rf"(?={_CONTROL_LOOKALIKE_PATTERN})(.)")
_ESCAPED = re.compile(rf"(?={_CONTROL_LOOKALIKE_PATTERN})(.)\\")
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return _ESCAPABLE.sub(r"\1\\", text) if "[" in text or "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """Return the turn wrapped in role markers, with the start and end offsets of its escaped text."""
    opening, closing = ROLE_MARKERS.get(role) or (
        f"{ROLE}{escape(role)}{SAYS}",
        ROLE_END,
    )
    escaped = escape(text)
    return f"{opening}{escaped}{closing}\n", len(opening), len(opening) + len(escaped)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(formatted)
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_OPENING_MARKER or marker == SAYS:
            yield _ROLE_BY_OPENING_MARKER.get(marker) or unescape(before), unescape(
                after
            )
