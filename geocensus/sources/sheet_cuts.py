"""Split the XML of a large worksheet at row boundaries, and its shared strings at item boundaries, for parallel parsing.

A sheet is one compressed stream, so a single task has to decompress it. Decompression is much cheaper
than parsing, so that task only scans for row start tags and emits the chunks between them.
"""

import re
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

# Splitting stops at any row or header longer than this many bytes.
_LOOK_AHEAD = 2 * 1024 * 1024

_PROLOG_PATTERN = re.compile(
    rb"[^<]*(?:<\?xml[^>]*>\s*)?<([^\s<>!?]+)[^<]*(?:<[^!?][^<]*)*?<((?:\w+:)?)sheetData>"
)
_SHARED_STRINGS_PROLOG_RE = re.compile(
    rb"[^<]*(?:<\?xml[^>]*>\s*)?<((?:\w+:)?)sst\s[^<]*(?=<\1si[\s/>])"
)
_STRING_ITEM_RE = re.compile(rb"<((?:[^\s<>/:]+:)?)si[\s/>]")
_ROW_PATTERN_TEMPLATE = rb"""<%brow(?=[\s/>])(?:(?:\s+[^\s=<>]+\s*=\s*(?:"[^"]*"|'[^']*'))*?\s+r\s*=\s*["']([^"']*))?"""


class _XmlSplitter:
    """Base class for XML splitters: `pieces` yields leading chunks while splitting is safe, and `rest` returns the remainder."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = stream.read(_LOOK_AHEAD)

    def rest(self) -> list[BinaryIO]:
        """Return the streams that, concatenated, form the remaining document."""
        return [BytesIO(self._unread), self._stream]

    def short_rest(self) -> bytes | None:
        """Return the remaining document if it is fully buffered, and so no larger than a chunk; otherwise None."""
        next_byte = self._stream.read(1)
        self._unread += next_byte
        return None if next_byte else self._unread

    def _read_past(self, place: int) -> None:
        self._unread += self._stream.read(
            max(place + _LOOK_AHEAD - len(self._unread), 0)
        )


class SharedStringsSplitter(_XmlSplitter):
    """Splits a shared strings table into smaller tables. Strings are referenced by index, so they are also counted."""

    def pieces(self, n_bytes: int) -> Iterator[tuple[bytes, int]]:
        """Yield tables of about `n_bytes` with their string counts. Stop at any markup that could make a count wrong."""
        if not (prolog := _SHARED_STRINGS_PROLOG_RE.match(self._unread)):
            return
        header = prolog[0]
        prefix = prolog[1]
        closing_tag = b"</%bsst" % prolog[1]
        while True:
            self._read_past(len(header) + n_bytes)
            if not (
                next_item := _STRING_ITEM_RE.search(self._unread, len(header) + n_bytes)
            ):
                return
            body = self._unread[len(header) : next_item.start()]
            item_prefixes = _STRING_ITEM_RE.findall(body)
            if set(item_prefixes) != {prefix} or any(
                token in body for token in (b"<!", b"<?", b"xmlns", closing_tag)
            ):
                return
            yield b"%b%b%b>" % (header, body, closing_tag), len(item_prefixes)
            self._unread = header + self._unread[next_item.start() :]


class SheetSplitter(_XmlSplitter):
    """Splits a sheet into smaller sheets, each of which repeats the header rows up to row number `n_head_rows`."""

    def __init__(self, stream: BinaryIO, n_head_rows: int):
        super().__init__(stream)
        self._n_head_rows = n_head_rows

    def pieces(self, n_bytes: int) -> Iterator[bytes]:
        """Yield sheets with about `n_bytes` of data rows each. Stop at XML comments or other markup that can hide tags."""
        if not (prolog := _PROLOG_PATTERN.match(self._unread)):
            return
        root_tag, prefix = prolog.groups()
        row_pattern = re.compile(_ROW_PATTERN_TEMPLATE % prefix)
        closing_tag = b"</%bsheetData" % prefix
        header, start, last_row_no = None, prolog.end(), 0
        while True:
            self._read_past(start + n_bytes)
            for row_match in row_pattern.finditer(self._unread, start):
                if row_match[1] is not None and not row_match[1].isdigit():
                    return
                row_no = int(row_match[1] or last_row_no + 1)
                if header is None and row_no > self._n_head_rows:
                    header = self._unread[: row_match.start()]
                    start = row_match.start()
                if header and row_match.start() >= start + n_bytes:
                    break
                last_row_no = row_no
            else:
                return
            if any(
                self._unread.find(token, prolog.end(), row_match.start()) >= 0
                for token in (b"<!", b"<?", closing_tag)
            ):
                return
            yield b"%b%b></%b>" % (
                self._unread[: row_match.start()],
                closing_tag,
                root_tag,
            )
            # Row numbers are optional, so insert an empty numbered row to carry the numbering into the next chunk.
            preamble = b'%b<%brow r="%d"/>' % (header, prefix, last_row_no)
            self._unread, start = preamble + self._unread[row_match.start() :], len(
                preamble
            )
