"""Split planning and split readers for XML files.

A file is divided into segments at the first record tag after each fixed-size byte interval. Each
segment is scanned independently, and the resulting summaries are combined in order to determine
which boundaries are safe split points and which elements are open there. Wrapped in those
elements, each split is a standalone document, and the file is well-formed if and only if all of
its splits are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import accumulate, chain
from typing import Any
from xml.parsers import expat

import pyarrow as pa

from tallyhouse.session import pickle_module_by_value
from tallyhouse.sources.xml_records import (
    SECTION_DELIMITERS,
    RecordLayout,
    make_error_row,
    parse_records,
    salvage_records,
    find_syntax_error,
)

pickle_module_by_value(__name__)

_CHUNK_BYTES = 1 << 18
_MAX_TAG_NAME_LENGTH = 256
# Maps opening to closing delimiters for comments, CDATA sections and processing instructions.
_CLOSING_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>|(<!--|<!\[CDATA\[|<\?).*"""
    r"""|<(/?)([^\s<>/]+)(?:\s[^<>"']*?(?:(?:"[^<"]*"|'[^<']*')[^<>"']*?)*)?(/?)>""",
    re.DOTALL | re.ASCII,
)

# A segment's start offset, end offset (exclusive) and scan summary.
Segment = tuple[int, int, Any]


@dataclass(frozen=True)
class FileSplit:
    """A file's byte range and its enclosing tags. If ``problem`` is set, it is not parsed."""

    start: int
    end: int
    opening: bytes = b""
    closing: bytes = b""
    problem: str | None = None


def _read_chunks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    return (
        file.read_at(min(_CHUNK_BYTES, end - i), i)
        for i in range(start, end, _CHUNK_BYTES)
    )


def _read_prolog(file: pa.NativeFile) -> bytes:
    """Return the bytes before the root element, which may set the encoding and define entities."""
    parser, offsets = expat.ParserCreate(), []
    parser.StartElementHandler = lambda *_: offsets.append(parser.CurrentByteIndex)
    chunks = _read_chunks(file, 0, file.size())
    with suppress(expat.ExpatError, LookupError, ValueError):
        while not offsets and (chunk := next(chunks, None)):
            parser.Parse(chunk)
    return file.read_at(offsets[0] if offsets else 0, 0)


def _find_next_record(
    file: pa.NativeFile, layout: RecordLayout, start: int, end: int
) -> int:
    """Return the offset of the first record start tag in ``[start, end)``, or ``end`` if none."""
    pattern = re.compile(b"<" + layout.name_pattern)
    for offset in range(start, end, _CHUNK_BYTES):
        match = pattern.search(
            file.read_at(_CHUNK_BYTES + _MAX_TAG_NAME_LENGTH, offset)
        )
        if match and match.start() < _CHUNK_BYTES:
            return min(offset + match.start(), end)
    return end


def read_segment(
    file: pa.NativeFile, layout: RecordLayout, offset: int, width: int
) -> tuple[int, int, bytes] | None:
    """Return the bounds and markup of the segment that starts in the given byte range, if any."""
    root, size = len(_read_prolog(file)), file.size()
    limit = min(offset + width, size)
    start = (
        _find_next_record(file, layout, max(offset, root + 1), limit) if offset else 0
    )
    if start >= limit:
        return None
    end = _find_next_record(file, layout, max(limit, root + 1), size)
    whole_file = (start, end) == (0, size)
    return (
        start,
        end,
        b"" if whole_file else file.read_at(end - max(start, root), max(start, root)),
    )


class StrictReader:
    """Reader that rejects a whole file unless it is well-formed."""

    @staticmethod
    def survey(markup: bytes) -> dict[str, tuple[list[str], list[str], str]]:
        """Summarize the elements a segment closes and leaves open, and the section it ends in.

        Returns one summary per possible start state: inside each section type, or outside any.
        """
        text, summaries = markup.decode("latin-1"), {}
        for section, closing_delimiter in {"": "", **_CLOSING_DELIMITERS}.items():
            closed, opened, end_section = [], [], section
            if (delimiter_pos := text.find(closing_delimiter)) >= 0:
                end_section = ""
                for token in _MARKUP_PATTERN.finditer(
                    text, delimiter_pos + len(closing_delimiter)
                ):
                    end_section, is_end_tag, name, is_self_closing = token.groups("")
                    if is_end_tag and opened[-1:] == [name]:
                        opened.pop()
                    elif is_end_tag:
                        # An empty name matches no start tag, which marks the file as malformed.
                        closed.append("" if opened else name)
                    elif name and not is_self_closing:
                        opened.append(name)
            summaries[section] = closed, opened, end_section
        return summaries

    @staticmethod
    def pieces(layout: RecordLayout, segments: Sequence[Segment]) -> list[FileSplit]:
        """Split at segment boundaries inside the root but outside all sections and records."""
        size = segments[-1][1]
        is_record = re.compile(layout.name_pattern.decode()).fullmatch
        splits, stack, section = [FileSplit(0, size)], [], ""
        for _, end, summaries in segments:
            closed, opened, section = summaries[section]
            if closed != stack[::-1][: len(closed)]:
                return [FileSplit(0, size, problem=f"mismatched tag before byte {end}")]
            stack = stack[: len(stack) - len(closed)] + opened
            if end < size and stack and not section and not any(map(is_record, stack)):
                opening = "".join(f"<{name}>" for name in stack).encode("latin-1")
                closing = "".join(f"</{name}>" for name in reversed(stack)).encode(
                    "latin-1"
                )
                splits[-1] = replace(splits[-1], end=end, closing=closing)
                splits.append(FileSplit(end, size, opening))
        if stack or section:
            return [
                FileSplit(
                    0, size, problem=f"unclosed element or section at byte {size}"
                )
            ]
        return splits

    @staticmethod
    def rows(
        layout: RecordLayout, file: pa.NativeFile, split: FileSplit
    ) -> Iterator[tuple]:
        """Yield a split's records, or a single error row.

        The split is streamed twice, to validate and then to parse, and never fully held in memory.
        """
        prefix = _read_prolog(file) + split.opening if split.start else b""

        def iter_chunks() -> Iterator[bytes]:
            parts = chain(
                [prefix], _read_chunks(file, split.start, split.end), [split.closing]
            )
            return filter(None, parts)

        if error := split.problem or find_syntax_error(
            iter_chunks(), split.start - len(prefix)
        ):
            return iter([make_error_row(layout, error)])
        return parse_records(layout, iter_chunks())


class SalvageReader:
    """Reader that recovers intact records from malformed files."""

    @staticmethod
    def survey(markup: bytes) -> list[list[bool]]:
        """Return, for each section type, whether its first and last delimiters open a section."""
        matches = (
            re.findall(b"|".join(map(re.escape, pair)), markup)
            for pair in SECTION_DELIMITERS
        )
        return [
            [token.startswith(b"<") for token in tokens[:1] + tokens[-1:]]
            for tokens in matches
        ]

    @staticmethod
    def pieces(layout: RecordLayout, segments: Sequence[Segment]) -> list[FileSplit]:
        """Split at segment boundaries that are not inside a comment or CDATA section."""
        in_section = set()
        for flags in zip(*(summary for *_, summary in segments)):
            preceding = list(accumulate(flags, lambda acc, x: x or acc))
            following = list(accumulate(reversed(flags), lambda acc, x: x or acc))[::-1]
            pairs = enumerate(zip(preceding, following[1:]), start=1)
            in_section |= {
                i
                for i, (prev, next_) in pairs
                if prev[-1:] + next_[:1] == [True, False]
            }
        offsets = [
            start for i, (start, *_) in enumerate(segments) if i not in in_section
        ]
        return list(map(FileSplit, offsets, [*offsets[1:], segments[-1][1]]))

    @staticmethod
    def rows(
        layout: RecordLayout, file: pa.NativeFile, split: FileSplit
    ) -> Iterator[tuple]:
        """Yield one row per record in a split, including malformed records."""
        content = file.read_at(split.end - split.start, split.start)
        return salvage_records(layout, _read_prolog(file), content)
