"""Chat template for rendering conversation turns as text and parsing them back."""

import re

# Opening and closing markers for the standard roles. Any other role name is written between [ROLE] and [TEXT].
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")

_CONTROL_STRINGS = [
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
]
_CONTROL_PATTERN = re.compile("({})".format("|".join(map(re.escape, _CONTROL_STRINGS))))
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    r"""Escape all control strings in ``text``: backslashes are doubled, and ``</s>`` becomes ``<\/s>``."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """Return the rendered, newline-terminated turn, and the start and end offsets of the escaped ``text`` in it."""
    before_role, before_text, after_text = OTHER_ROLE_MARKERS
    opening, closing = ROLE_MARKERS.get(role) or (
        before_role + escape(role) + before_text,
        after_text,
    )
    body = escape(text)
    return f"{opening}{body}{closing}\n", len(opening), len(opening) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of each turn in ``formatted``."""
    _, *parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for marker, body in zip(parts[::2], map(unescape, parts[1::2])):
        if marker == OTHER_ROLE_MARKERS[0]:
            custom_role = body
        elif marker in _ROLE_BY_OPENING_MARKER or marker == OTHER_ROLE_MARKERS[1]:
            turns.append((_ROLE_BY_OPENING_MARKER.get(marker, custom_role), body))
    return turns
