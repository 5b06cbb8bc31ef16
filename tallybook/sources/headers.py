"""CSV header parser that reads in chunks, so that headers may be of any length."""

import codecs
import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

from tallybook.functions.csv_fields import FIELD_PATTERN
from tallybook.functions.text import WHITESPACE

CHUNK_BYTES = 1024 * 1024

# Matches a quoted field that may be unterminated, capturing a trailing quote that could start an escaped ("") pair.
_OPEN_FIELD = re.compile(r'"[^"]*+(?:""[^"]*+)*+("?)')


class Header(NamedTuple):
    """Metadata for the first non-blank line of a file.

    ``positions`` maps each requested column name to the zero-based index of its first occurrence, or -1 if missing.
    ``header_digest`` is the MD5 of the line without its terminator, and ``lines_before`` counts the lines up to and
    including the header. ``has_return`` indicates whether the line contains an embedded carriage return.
    """

    positions: dict[str, int]
    field_count: int
    header_digest: str
    lines_before: int
    has_return: bool


def read_header(
    file: BinaryIO, names: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> Header | None:
    """Find the lowercase ``names`` in the header, leaving ``file`` at the next line. Return None if all lines are blank."""
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    line_count, line_start = 0, -1
    while file.tell() > line_start:
        line_count = line_count + 1
        line_start = file.tell()
        state = _LineScanState(names)
        for chunk in codecs.iterdecode(
            _read_line_chunks(file, chunk_bytes), "utf-8", "replace"
        ):
            state.feed(chunk)
        if not state.is_blank:
            return state.finish(line_count)
    return None


def _read_line_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[bytes]:
    """Yield one line in chunks, without its terminator. A trailing CR is buffered until known not to end the line."""
    pending_cr = b""
    while chunk := file.readline(chunk_bytes):
        yield (pending_cr + chunk).removesuffix(b"\n").removesuffix(b"\r")
        if chunk.endswith(b"\n"):
            return
        pending_cr = b"\r" if chunk.endswith(b"\r") else b""


class _LineScanState:
    """Incremental parser state for one line. The only text buffered is the start of the last, incomplete field."""

    def __init__(self, names: Sequence[str]):
        self.is_blank = True
        self._positions = dict.fromkeys(names, -1)
        self._spellings = {
            variant: name
            for name in names
            for variant in (name, f'"{name}"', f'"{name}')
        }
        self._field_count = 0
        self._has_return = False
        self._digest = hashlib.md5(usedforsecurity=False)
        self._unfinished = ""

    def feed(self, chunk: str) -> None:
        self.is_blank &= not chunk.strip(WHITESPACE)
        self._has_return |= "\r" in chunk
        self._digest.update(chunk.encode())
        *fields, last_field = re.findall(
            FIELD_PATTERN, f",{self._unfinished}{chunk.lower()}"
        )
        self._note(fields)
        if len(last_field) > max(map(len, self._spellings)):
            # Too long to match any name. Keep only the quoting state, which decides whether a comma ends the field.
            last_field = (
                f'"?{quote_match[1]}'
                if (quote_match := _OPEN_FIELD.fullmatch(last_field))
                else "?"
            )
        self._unfinished = last_field

    def finish(self, line_count: int) -> Header:
        self._note([self._unfinished])
        return Header(
            self._positions,
            self._field_count,
            self._digest.hexdigest(),
            line_count,
            self._has_return,
        )

    def _note(self, fields: list[str]) -> None:
        for index in sorted(map(fields.index, self._spellings.keys() & fields)):
            if self._positions[name := self._spellings[fields[index]]] < 0:
                self._positions[name] = self._field_count + index
        self._field_count += len(fields)
