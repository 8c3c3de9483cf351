"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), using only Spark SQL functions.

A k-mer is a sequence of ``k`` consecutive tokens. It is an anchor if its s-mer with the lowest hash
is the first or the last. This depends only on the k-mer, so a passage has the same anchors wherever
it appears, and any ``2k - s - 1`` consecutive tokens contain at least one anchor.
A fingerprint is the array of a text's anchors and their positions. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    concat_ws,
    get,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import index_range, let, text_or_empty

# Thai, Lao, Myanmar, Khmer, kana and Han, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}"
)
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Syncmer lengths ``k`` and ``s``, and a token regex (``WORD_PATTERN`` or ``CHARACTER_PATTERN``)."""

    k: int = 8
    s: int = 2
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: Column) -> Column:
        """Return ``array<struct<position, hash>>``, where position is the k-mer's token offset.

        Both ends of the text are padded with ``k - 1`` empty tokens so that very short texts also
        have anchors. Positions can therefore be negative.
        """
        padding = array_repeat(lit(""), self.k - 1)
        tokens = concat(padding, regexp_extract_all(text, lit(self.unit), 0), padding)
        return let(
            tokens,
            lambda bound_tokens: let(
                self._inner_hashes(bound_tokens), self._closed_syncmers
            ),
        )

    def _inner_hashes(self, tokens: Column) -> Column:
        has_tokens = size(tokens) > 2 * (self.k - 1)
        starts = index_range(when(has_tokens, size(tokens) - self.s + 1).otherwise(0))
        return transform(
            starts, lambda start: xxhash64(*(tokens[start + i] for i in range(self.s)))
        )

    def _closed_syncmers(self, hashes: Column) -> Column:
        def get_smer_hashes(start: Column) -> list[Column]:
            return [hashes[start + offset] for offset in range(self.k - self.s + 1)]

        def is_closed(start: Column) -> Column:
            smer_hashes = get_smer_hashes(start)
            return least(smer_hashes[0], smer_hashes[-1]) == least(*smer_hashes)

        def build_anchor(start: Column) -> Column:
            position = start - (self.k - 1)
            return struct(
                position.alias("position"),
                xxhash64(*get_smer_hashes(start)).alias("hash"),
            )

        return transform(
            F.filter(index_range(size(hashes) - self.k + self.s), is_closed),
            build_anchor,
        )


def fingerprint(
    docs_df: DataFrame,
    syncmers: Syncmers = Syncmers(),
    *,
    text: str = "text",
    output: str = "anchors",
) -> DataFrame:
    """Add each document's anchors as the ``output`` column, replacing it if it exists.

    Text that is null or has no tokens has no anchors. Ties between s-mer hashes are resolved in
    favor of the first or last s-mer. Rows are processed independently: duplicates are preserved,
    and empty input produces an empty result.
    """
    return docs_df.withColumn(output, syncmers.anchors(text_or_empty(text)))


def format_anchors(anchors: Column) -> Column:
    """Format anchors as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    formatted = transform(anchors, lambda a: concat_ws(":", a.position, F.hex(a.hash)))
    return array_join(formatted, " ")


def matches(left: Column, right: Column) -> Column:
    """Return the positions of anchors shared by two fingerprints as ``array<struct<left, right>>``.

    A repeated anchor uses its first position. Pairs are sorted by left position, and all pairs
    from one copied passage have the same offset between their left and right positions.
    """
    return _filter_shared_anchors(_align_anchors(left, right))


def likeness(left: Column, right: Column) -> Column:
    """Score fingerprint similarity from 0 (no shared anchors) to 1 (identical or both empty).

    Half of the score is the Jaccard similarity of the distinct anchors. The other half comes from
    matches that are the same distance from the previous match in both texts.
    """

    def score_matches(pairs: Column) -> Column:
        def get_offset(i: Column) -> Column:
            return pairs[i].right - pairs[i].left

        same_offset_indices = F.filter(
            index_range(size(pairs) - 1), lambda i: get_offset(i) == get_offset(i + 1)
        )
        return size(pairs) + size(same_offset_indices)

    def compute_similarity(anchors: Column) -> Column:
        raw_score = let(_filter_shared_anchors(anchors), score_matches)
        return when(size(anchors) > 0, raw_score / (2 * size(anchors) - 1)).otherwise(
            1.0
        )

    return let(_align_anchors(left, right), compute_similarity)


def _first_positions(anchors: Column) -> Column:
    def deduplicate_by_hash(sorted_anchors: Column) -> Column:
        return F.filter(
            sorted_anchors,
            lambda a, i: ~a.hash.eqNullSafe(get(sorted_anchors, i - 1).hash),
        )

    entries = transform(anchors, lambda a: struct(a.hash.alias("hash"), a.position))
    return map_from_entries(let(sort_array(entries), deduplicate_by_hash))


def _align_anchors(left: Column, right: Column) -> Column:
    def pair_positions(_: Column, a: Column, b: Column) -> Column:
        return struct(a.alias("left"), b.alias("right"))

    return map_values(
        map_zip_with(_first_positions(left), _first_positions(right), pair_positions)
    )


def _filter_shared_anchors(pairs: Column) -> Column:
    return sort_array(
        F.filter(pairs, lambda p: p.left.isNotNull() & p.right.isNotNull())
    )
