"""Parse an XML document into rows of raw strings according to a record layout.

A file's records are accepted only if the whole file is well-formed. Spark's built-in XML readers
cannot guarantee that: the file source accepts a file truncated between two records, and
``from_xml`` accepts anything after the root element. Tasks therefore use the standard library's
parser. Names are matched without their namespace prefixes, which need not be declared.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count, islice, repeat
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Opening and closing delimiters of comments and CDATA sections.
SECTION_DELIMITERS = ((b"<!--", b"-->"), (b"<![CDATA[", b"]]>"))


@dataclass(frozen=True)
class RecordLayout:
    """A record's tag and a mapping from each column to its element or ``@attribute`` path."""

    tag: str
    paths: Mapping[str, str]

    @property
    def name_pattern(self) -> bytes:
        """A regex matching the record's tag name, with or without a namespace prefix."""
        return rb"(?:[^\s<>/:!?]+:)?%b(?![^\s/>])" % re.escape(self.tag.encode())


def find_syntax_error(chunks: Iterable[bytes], offset: int = 0) -> str | None:
    """Return a document's first syntax error, or None. External entities are never fetched."""

    def reject_entity(entity: str, *_: object) -> None:
        raise ValueError(f"undefined entity {entity}")

    parser = expat.ParserCreate()
    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = reject_entity
    try:
        for chunk in chunks:
            parser.Parse(chunk)
        parser.Parse(b"", True)
    except expat.ExpatError as error:
        return f"{expat.ErrorString(error.code)} at byte {max(parser.ErrorByteIndex + offset, 0)}"
    except (LookupError, ValueError) as error:
        return str(error)
    return None


def parse_records(layout: RecordLayout, chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Yield ``(pos, *values, None)`` for each record of a well-formed document.

    Values are untrimmed, and None if missing or empty. The document is never fully held in memory.
    """
    num_parsed = 0
    for records in _iter_record_batches(chunks, layout.tag):
        columns = [_extract_values(records, path) for path in layout.paths.values()]
        yield from zip(count(num_parsed + 1), *columns, repeat(None))
        num_parsed += len(records)


def make_error_row(layout: RecordLayout, error: str, pos: int | None = None) -> tuple:
    """Build the error row for a document or record that cannot be parsed."""
    return pos, *repeat(None, len(layout.paths)), error


def salvage_records(
    layout: RecordLayout, prolog: bytes, content: bytes
) -> Iterator[tuple]:
    """Parse each record independently. A malformed record yields an error row at its position."""
    for pos, fragment in enumerate(_iter_record_fragments(content, layout), start=1):
        if error := find_syntax_error([prolog, fragment], -len(prolog)):
            yield make_error_row(layout, error, pos)
        else:
            for row in islice(parse_records(layout, [prolog, fragment]), 1):
                yield pos, *row[1:]


def _iter_record_batches(chunks: Iterable[bytes], tag: str) -> Iterator[list[Element]]:
    """Yield a document's records in batches, discarding subtrees once they are processed."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    document = builder.start("", {})
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.buffer_text = builder.data, True

    def find_records(elements: Iterable[Element]) -> list[Element]:
        if any(":" in name for name in parser.intern if name):
            elements = map(_strip_namespace_prefixes, elements)
        return [record for element in elements for record in element.iter(tag)]

    for chunk in chunks:
        for root in document:
            if _local_name(root.tag) != tag:
                yield find_records(root[:-1])
                del root[:-1]
        parser.Parse(chunk)
    parser.Parse(b"", True)
    yield find_records(document)


def _local_name(name: str) -> str:
    return name.rpartition(":")[2]


def _strip_namespace_prefixes(tree: Element) -> Element:
    for element in tree.iter():
        element.tag = _local_name(element.tag)
        element.attrib = {
            _local_name(name): value for name, value in element.items()
        } | element.attrib
    return tree


def _extract_values(nodes: list[Element | None], path: str) -> list[str | None]:
    for step in path.split("/"):
        if step.startswith("@"):
            return [
                None if node is None else node.get(step[1:]) or None for node in nodes
            ]
        nodes = [None if node is None else node.find(step) for node in nodes]
    return [
        None if node is None else _get_direct_text(node) if len(node) else node.text
        for node in nodes
    ]


def _get_direct_text(node: Element) -> str | None:
    return "".join(filter(None, [node.text, *(child.tail for child in node)])) or None


def _iter_record_fragments(content: bytes, layout: RecordLayout) -> Iterator[bytes]:
    """Yield each record's bytes, from its start tag to its end tag or else to the next record.

    Tags inside a comment or CDATA section are ignored. A section that isn't closed before the next
    of its type opens is not treated as a section, and corrupts only the record that contains it.
    """
    delimiters = (map(re.escape, pair) for pair in SECTION_DELIMITERS)
    sections = (
        rb"%b(?:(?!%b).)*?%b" % (begin, begin, end) for begin, end in delimiters
    )
    start = rb"(?P<start><%b(?P<empty>[^<>]*/>)?)" % layout.name_pattern
    end = rb"(?P<end></%b\s*>)" % layout.name_pattern
    record_start = None
    for match in re.finditer(b"|".join([*sections, start, end]), content, re.DOTALL):
        if match["start"]:
            if record_start is not None:
                yield content[record_start : match.start()]
            record_start = match.start()
        if (match["end"] or match["empty"]) and record_start is not None:
            yield content[record_start : match.end()]
            record_start = None
    if record_start is not None:
        yield content[record_start:]
