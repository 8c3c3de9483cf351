"""Format conversations as round-trip-validated training text, using only Spark SQL functions.

Each turn is rendered, parsed and compared with its source. On a mismatch, its control strings are
escaped; if it still differs, backslashes are escaped too. Text without conflicts, such as most
code, therefore reaches the model unchanged. The concatenated turns are validated the same way.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.llm.expressions import let, text_or_empty
from tallyhouse.operators.joins import attach_salted
from tallyhouse.operators.ordering import running_totals
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(opening role separator text closing)*``.

    A backslash escapes another backslash or the first character of a control string. Any other
    backslash is literal. The opening and closing markers, without trailing whitespace, are control
    strings everywhere; the separator is a control string only within roles.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"

    def __post_init__(self) -> None:
        for marker in (self.opening, self.separator, self.closing):
            if not re.fullmatch(r"[^\s\\][^\\]*", marker):
                raise ValueError(
                    "a marker may neither start with white space nor hold a backslash"
                )

    def render(self, turn: Column) -> Column:
        """Render a ``struct<role, text>`` with the minimum escaping needed to round-trip.

        Returns ``struct<head, body>``: the prefix before the text, and the rendered text.
        """

        def try_render(role: Column, text: Column) -> Column:
            head = concat(lit(self.opening), role, lit(self.separator))
            return let(
                struct(head.alias("head"), text.alias("body")), keep_if_round_trips
            )

        def keep_if_round_trips(rendered: Column) -> Column:
            return when(self.parse(self.closed(rendered)) == array(turn), rendered)

        def escape(field: Column, pattern: str) -> Column:
            return regexp_replace(field, f"(?={pattern})", r"\\")

        return coalesce(
            try_render(turn.role, turn.text),
            try_render(
                escape(turn.role, self._in_role), escape(turn.text, self._in_text)
            ),
            try_render(
                escape(turn.role, self._special), escape(turn.text, self._special)
            ),
        )

    def closed(self, rendered: Column) -> Column:
        """Return the full text of a rendered turn, including the closing marker."""
        return concat(rendered.head, rendered.body, lit(self.closing))

    def parse(self, formatted: Column) -> Column:
        """Parse text into ``array<struct<role, text>>``, or null if it doesn't match the grammar.

        The parser reads left to right without backtracking.
        """
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        role_pattern = self._field(self._in_role)
        text_pattern = self._field(self._in_text)
        turn_pattern = lit(
            rf"\G{opening}({role_pattern}){separator}{text_pattern}{closing}"
        )

        def parse_turn(rendered: Column) -> Column:
            def build_turn(role: Column) -> Column:
                start = length(role) + len(self.opening + self.separator)
                body = rendered.substr(
                    start + 1, length(rendered) - start - len(self.closing)
                )
                role = self.unescape(role)
                body = self.unescape(body)
                return struct(role.alias("role"), body.alias("text"))

            return let(
                regexp_extract(rendered, f"{opening}({role_pattern})", 1), build_turn
            )

        def parse_if_full_match(full_text: Column, turns: Column) -> Column:
            return when(
                array_join(turns, "") == full_text, transform(turns, parse_turn)
            )

        return let(
            formatted,
            lambda full_text: let(
                regexp_extract_all(full_text, turn_pattern, 0),
                lambda t: parse_if_full_match(full_text, t),
            ),
        )

    def unescape(self, field: Column) -> Column:
        """Remove the escaping from a rendered role or text."""
        return regexp_replace(field, rf"\\({self._special})", "$1")

    @property
    def _in_text(self) -> str:
        return "|".join(
            re.escape(marker.rstrip()) for marker in (self.opening, self.closing)
        )

    @property
    def _in_role(self) -> str:
        return f"{self._in_text}|{re.escape(self.separator)}"

    @property
    def _special(self) -> str:
        special_chars = sorted(
            {"\\", self.opening[0], self.separator[0], self.closing[0]}
        )
        return "[" + "".join(rf"\x{{{ord(char):X}}}" for char in special_chars) + "]"

    def _field(self, control_pattern: str) -> str:
        plain = f"[^{self._special[1:]}"
        special = self._special
        return rf"(?:{plain}++|\\{special}|(?!{control_pattern}){special})*+"


def _assign_parts(source_df: DataFrame, size: int) -> DataFrame:
    """Add ``part``: the row's zero-based position in its conversation, floor-divided by ``size``.

    Only multi-part conversations are sorted. Duplicate rows are collapsed into one row with a
    count before the sort, because range partitioning cannot split identical keys.
    """
    long_convs_df = materialize(
        source_df.groupBy("conv_id").count().filter(col("count") > size)
    )
    if long_convs_df.isEmpty():
        return source_df.selectExpr("*", "0L AS part")

    offsets_df = materialize(
        running_totals(long_convs_df, ["conv_id"], conversation_end="count")
    )
    salted_join = partial(
        attach_salted, keys=["conv_id"], size="count", spread="spark_partition_id()"
    )
    joined_df = salted_join(source_df, offsets_df).withColumn(
        "before", expr("conversation_end - count")
    )
    distinct_df = materialize(joined_df.groupBy(*source_df.columns, "before").count())
    parts_df = (
        running_totals(distinct_df, ["conv_id", "turn", "source"], end="count")
        .withColumns(
            {"first": expr("end - before - count"), "last": expr("end - before - 1")}
        )
        .withColumn(
            "part", expr(f"explode(sequence(first div {size}, last div {size}))")
        )
    )
    positions_sql = f"sequence(greatest(first, part * {size}), least(last, (part + 1) * {size} - 1))"
    exploded_df = parts_df.selectExpr(
        *source_df.columns, "part", f"explode({positions_sql}) AS place"
    ).drop("place")
    return (
        salted_join(source_df, offsets_df, how="left_anti")
        .selectExpr("*", "0L AS part")
        .union(exploded_df)
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: the zero-based ``start`` and
    ``length``, in code points, of each ``trained_role`` text. Each part has ``turns_per_part``
    rows (the last may have fewer), so very long conversations are split across rows and tasks
    regardless of turn numbering. Parts are numbered from 0 and concatenate to the full text.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Empty input gives empty output.
    """
    role, text = (
        make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    source_df = turns.select(
        "conv_id", turn_number.alias("turn"), struct(role, text).alias("source")
    )
    source_df = _assign_parts(source_df, turns_per_part)

    rendered = col("written")
    source = col("source")
    preceding_window = Window.partitionBy("conv_id", "part").orderBy("turn", "source")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = zeroifnull(F.sum(length(template.closed(rendered))).over(preceding_window))
    span = struct(
        (offset + length(rendered.head)).cast("int").alias("start"),
        length(rendered.body).alias("length"),
    )
    parts_df = (
        source_df.repartition("conv_id", "part")
        .withColumn("written", template.render(source))
        .withColumn("span", when(source.role == trained_role, span))
        .withColumn("whole", template.closed(rendered))
        .groupBy("conv_id", "part")
        .agg(
            expr("sort_array(collect_list(struct(turn, source, whole, span))) AS turns")
        )
    )

    formatted = array_join("turns.whole", "")
    round_trips = template.parse(formatted) == col("turns.source")
    round_trip_error = raise_error(
        format_string("conversation %s doesn't read back", "conv_id")
    )
    return parts_df.select(
        "conv_id",
        "part",
        when(round_trips, formatted).otherwise(round_trip_error).alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
    )


def parse_chats(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` and the unescaped ``loss_text`` to each formatted part."""
    formatted = col("formatted")
    span_texts = transform(
        "loss_spans",
        lambda span: template.unescape(formatted.substr(span.start + 1, span.length)),
    )
    return parts_df.withColumns(
        {"turns": template.parse(formatted), "loss_text": array_join(span_texts, "")}
    )
