"""Chat template that serializes each turn as ``<turn>role``, a newline, the text, ``</turn>`` and a newline.

Escaping doubles each backslash and inserts one after the ``<`` of any literal turn marker. Markers therefore never
appear inside a role or text, regardless of the input, and both round-trip exactly.
"""

import re
from collections.abc import Collection, Iterable

_NEEDS_ESCAPE = re.compile(r"\\|<(?=/?turn>)")
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn>((?:[^\\\n]|\\.)*+)\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and turn markers so the text can be embedded in a turn."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _ESCAPE.sub(r"\1", text)


def render(
    turns: Iterable[tuple[str, str]], loss_roles: Collection[str]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted conversation and the (start, end) code point offsets of text written by ``loss_roles``."""
    chunks, loss_mask, offset = [], [], 0
    for role, text in turns:
        header = "<turn>" + escape(role).replace("\n", "\\\n") + "\n"
        body = escape(text)
        footer = "</turn>\n"
        if role in loss_roles:
            loss_mask.append((offset + len(header), offset + len(header) + len(body)))
        chunks += [header, body, footer]
        offset += len(header) + len(body) + len(footer)
    return "".join(chunks), loss_mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse text produced by ``render`` back into (role, text) pairs."""
    turns, offset = [], 0
    while offset < len(formatted):
        match = _TURN.match(formatted, offset)
        if match is None:
            raise ValueError(f"No turn begins at character {offset}.")
        turns.append((unescape(match[1]), unescape(match[2])))
        offset = match.end()
    return turns
