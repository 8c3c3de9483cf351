"""Near-duplicate texts by circulant MinHash (Li and Li, "C-MinHash", ICML 2022).

1. One permutation scatters a text's shingles. A second, shifted by one place for each coordinate,
   gives the whole signature. Texts with equal sets of shingles go on as one.
2. Signatures are cut into bands, and texts that agree in a band share a bucket. Texts leave crowded
   buckets, such as those of a page template, if too many of their shingles are theirs alone.
3. Within buckets, whole signatures are compared. Texts that may be similar form families.
4. Within families, full sets of shingles are compared. Only this step links texts.

Steps 2 and 3 each lose a pair that is right at the threshold once in a million times.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    col,
    count,
    count_if,
    every,
    expr,
    lit,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.batches import (
    ArrayFunction,
    DictionaryEncodedWords,
    in_slices,
    list_offsets,
    offsets_to_row_indices,
    mix64,
    hash_strings,
)
from tallyhouse.llm.expressions import column_named, text_or_empty
from tallyhouse.llm.tiles import Tiling
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import attach_salted, broadcast_if_small
from tallyhouse.sources.scratch import materialize, release, short_lived_scratch

_FALSE_NEGATIVE_RATE = 1e-6
_SHINGLE_BATCH_SIZE = 2048
# A text counts as one row of a block for each so many shingles.
_SHINGLES_PER_LOAD = 1000
_SIGNATURE_SCHEMA = (
    "struct<n_shingles: bigint, digest: binary, signature: array<smallint>>"
)


@dataclass(frozen=True)
class MinHash:
    """What counts as a near duplicate, and how it is sought.

    Two texts are linked if the Jaccard similarity of their sets of shingles is at least
    ``similarity``. The permutations act on ``universe`` places. ``block_rows`` bounds the texts
    that a task compares at a time and never changes the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 4
    universe: int = 1 << 21
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        if self.sure_bands < 1:
            raise ValueError("this similarity needs more bands, or fewer rows in each")

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows

    @property
    def ratio(self) -> Fraction:
        """The similarity as a ratio of whole numbers."""
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def sure_bands(self) -> int:
        """The number of bands in which two linked texts all but surely agree."""
        return _binomial_lower_bound(self.bands, self.similarity**self.band_rows)

    @property
    def sure_coordinates(self) -> int:
        """The number of coordinates in which two linked texts all but surely agree."""
        return _binomial_lower_bound(self.coordinates, self.similarity)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = DictionaryEncodedWords.split(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)[words.codes]
        words_left = words.offsets[1:][
            offsets_to_row_indices(words.offsets)
        ] - np.arange(len(hashes))
        shingles = hashes
        for step in range(1, self.shingle_words):
            longer = mix64(shingles) + np.roll(hashes, -step)
            shingles = np.where(step < words_left, longer, shingles)
        return [
            np.unique(
                shingles[start:end][: max(end - start - self.shingle_words + 1, 1)]
            )
            for start, end in pairwise(words.offsets)
        ]

    def signer(self) -> ArrayFunction:
        """Make the function that gives each text's set size, set digest and signature."""
        random = np.random.default_rng(self.seed)
        places = np.arange(self.universe, dtype=np.int32)
        scatter = random.permutation(places)
        order = random.permutation(places)
        shifted = sliding_window_view(
            np.append(order, order[: self.coordinates]), self.coordinates
        )

        def sign(shingles: np.ndarray) -> np.ndarray:
            lowest = np.full(self.coordinates, self.universe, np.int32)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                some = scatter[
                    shingles[start : start + _SHINGLE_BATCH_SIZE] % self.universe
                ]
                np.minimum(lowest, shifted[some].min(axis=0), out=lowest)
            return lowest.astype(np.int16)

        def sign_all(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            fields = [
                pa.array(map(len, sets), pa.int64()),
                pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                pa.array(map(sign, sets), pa.list_(pa.int16())),
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_shingles", "digest", "signature"]
            )

        return sign_all


def _binomial_lower_bound(trials: int, chance: float) -> int:
    """Return the most successes that are reached except with ``_MISS_CHANCE``."""
    chances = (
        comb(trials, k) * chance**k * (1 - chance) ** (trials - k)
        for k in range(trials)
    )
    return sum(total <= _FALSE_NEGATIVE_RATE for total in accumulate(chances))


def _with_buckets(sets: DataFrame, settings: MinHash) -> DataFrame:
    """Store the sets that share enough bands with others, with their ``buckets`` and their sizes.

    Linked texts share ``sure_bands`` buckets, so they still meet in the smallest of these if each
    text stays out of its ``sure_bands - 1`` largest. That empties the buckets of common passages.
    ``company``, the total size of its buckets, is largest for a text that others were copied from.
    """
    starts = f"sequence(1, {settings.coordinates}, {settings.band_rows})"
    keys = f"transform({starts}, at -> xxhash64(at, slice(signature, at, {settings.band_rows})))"
    banded = sets.selectExpr("id", f"explode({keys}) AS bucket")
    shared = materialize(banded.groupBy("bucket").count().where("count > 1"))
    by_size = (
        attach_salted(banded, shared, ["bucket"], size="count", spread="id")
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(count, bucket))) AS buckets"),
            F.sum("count").alias("company"),
        )
        .where(F.size("buckets") >= settings.sure_bands)
    )
    smallest = (
        f"slice(buckets, 1, size(buckets) - {settings.sure_bands - 1}) AS buckets"
    )
    return materialize(
        by_size.join(sets, "id").selectExpr("id", "signature", "company", smallest)
    )


def _build_shingle_sets(
    texts: DataFrame, placed: DataFrame, settings: MinHash
) -> DataFrame:
    """Store the shingles of the texts that have buckets as ``item``. No other is shingled again."""

    def as_arrays(batch: pa.Array) -> pa.Array:
        sets = [shingles.view(np.int64) for shingles in settings.shingle_sets(batch)]
        return pa.array(sets, pa.list_(pa.int64()))

    item = in_slices(lambda: as_arrays, col("text"), "array<bigint>").alias("item")
    return materialize(_semi_join_on_id(texts, placed).select("id", item))


def _semi_join_on_id(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(chosen.select("id"), chosen.count()), "id", "left_semi"
    )


def _prune_hot_buckets(
    placed: DataFrame, full_sets: DataFrame, settings: MinHash
) -> DataFrame:
    """Take texts out of the crowded buckets in which they can have no link, and add ``aloof``.

    A shingle that no other text of any crowded bucket holds is in no intersection there. A text
    leaves if even a partner made of all its other shingles would fall short. It is aloof if any
    partner of at least its own size would, which can't be true of both ends of a link.
    """
    is_crowded = f"each.count > {settings.block_rows}"
    crowd = placed.where(f"exists(buckets, each -> {is_crowded})")
    if crowd.isEmpty():
        return placed.withColumn("aloof", lit(False))

    held = _semi_join_on_id(full_sets, crowd).withColumn("holder", xxhash64("item"))
    uses = held.selectExpr("holder", "explode(item) AS shingle").groupBy("shingle")
    own = uses.agg(F.min("holder").alias("holder"), count("*").alias("uses")).where(
        "uses = 1"
    )
    sizes = held.selectExpr("id", "holder", "bigint(size(item)) AS size").distinct()
    size = col("size")
    shared = expr("size - zeroifnull(count)")
    bounds = (
        sizes.join(own.groupBy("holder").count(), "holder", "left")
        .groupBy("id")
        .agg(
            every(
                ~_meets_jaccard_threshold(settings.ratio, shared, size + shared)
            ).alias("leaves"),
            every(~_meets_jaccard_threshold(settings.ratio, shared, 2 * size)).alias(
                "aloof"
            ),
        )
    )
    return materialize(
        placed.join(bounds, "id", "left").selectExpr(
            *("id", "signature", "company", "aloof IS TRUE AS aloof"),
            f"filter(buckets, each -> NOT ({is_crowded} AND leaves)) AS buckets",
        )
    )


def _signatures_agree(
    least: int, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    signatures = tile["item"].flatten().to_numpy().reshape(len(tile), -1)
    others = signatures[right]
    strips = (
        signatures[left[start : start + 32], None] for start in range(0, len(left), 32)
    )
    return np.vstack(
        [(strip == others).sum(axis=2, dtype=np.uint16) >= least for strip in strips]
    )


def _find_candidate_groups(placed: DataFrame, settings: MinHash) -> DataFrame:
    """Return the ``id`` of each set that may have a link, and its family as ``bucket``."""
    least = settings.sure_coordinates

    def is_close(signature: Column, pivot: Column) -> Column:
        agreeing = array_remove(zip_with(signature, pivot, lambda a, b: a == b), False)
        return F.size(agreeing) >= least

    traits = ("id", "company", "aloof")
    members = placed.selectExpr(
        "explode(buckets.bucket) AS bucket",
        "signature AS item",
        *traits,
        "1 load",
        "1L copies",
    )
    tiling = Tiling.of(
        members, is_close, settings.block_rows, centrality="company", aloof="aloof"
    )
    edges = tiling.spanning_edges(partial(_signatures_agree, least))
    return connected_components(edges).toDF("id", "bucket").join(placed[traits], "id")


def _meets_jaccard_threshold(similarity: Fraction, common, both_sizes):
    """Test Jaccard similarity in whole numbers, for arrays or columns."""
    return (
        common * similarity.denominator >= (both_sizes - common) * similarity.numerator
    )


def _compare_shingle_sets(
    similarity: Fraction, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count common shingles as products of 0/1 matrices, some shared shingles at a time."""
    offsets = list_offsets(tile["item"])
    shingle, _ = pd.factorize(tile["item"].flatten().to_numpy())
    is_shared = np.bincount(shingle) > 1
    held = np.flatnonzero(is_shared[shingle])
    held = held[np.argsort(shingle[held], kind="stable")]
    holder = offsets_to_row_indices(offsets)[held]
    strip, column = np.divmod(
        np.cumsum(is_shared)[shingle[held]] - 1, _SHINGLE_BATCH_SIZE
    )

    common = np.zeros((len(tile), len(tile)), np.int64)
    for start, end in pairwise([*np.unique(strip, return_index=True)[1], len(held)]):
        row, holders = pd.factorize(holder[start:end])
        matrix = np.zeros((len(holders), column[end - 1] + 1), np.float32)
        matrix[row, column[start:end]] = 1
        common[np.ix_(holders, holders)] += (matrix @ matrix.T).astype(np.int64)
    sizes = np.diff(offsets)
    return _meets_jaccard_threshold(
        similarity, common[np.ix_(left, right)], sizes[left, None] + sizes[right]
    )


def _verify_candidate_edges(members: DataFrame, settings: MinHash) -> DataFrame:
    """Compare the full sets of each family."""

    def is_close(shingles: Column, pivot: Column) -> Column:
        common = F.size(array_intersect(shingles, pivot)).cast("long")
        return _meets_jaccard_threshold(
            settings.ratio, common, F.size(shingles) + F.size(pivot)
        )

    load = f"greatest(size(item) / {_SHINGLES_PER_LOAD}, 1) AS load"
    members = members.where("size(item) > 0").selectExpr("*", load, "1L AS copies")
    tiling = Tiling.of(
        members, is_close, settings.block_rows, centrality="company", aloof="aloof"
    )
    return tiling.spanning_edges(partial(_compare_shingle_sets, settings.ratio))


def find_near_duplicate_texts(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents that are linked directly or through others.

    Words are runs of anything but ASCII white space, with A to Z in lower case. A text with too
    few words for a shingle is one shingle. Shingles are told apart by 64-bit hashes.

    Returns, for every row, ``key``, ``n_shingles``, ``component_id``, the lowest key of its group,
    and ``kept``: whether that is its own. Other columns are ignored. A null text, or one without
    words, has no shingles and no links. A row with a null key has no links, a null component, and
    is kept. Rows that repeat a key are one document and all get its component. An empty table
    gives an empty result.
    """
    texts = docs.select(col(key).alias("id"), text_or_empty(text).alias("text"))
    with short_lived_scratch() as keep:
        signing = in_slices(settings.signer, col("text"), _SIGNATURE_SCHEMA).alias(
            "signed"
        )
        signed = materialize(texts.select("id", signing).select("id", "signed.*"))
        comparable = signed.where("id IS NOT NULL AND n_shingles > 0")
        totals = (F.min("id").alias("id"), count("*").alias("copies"))
        sets = materialize(comparable.groupBy("digest", "signature").agg(*totals))

        copied = materialize(
            sets.where("copies > 1").selectExpr("digest", "id AS b", "copies")
        )
        holders = comparable.selectExpr("digest", "id AS a")
        copies = attach_salted(holders, copied, ["digest"], size="copies", spread="a")
        with short_lived_scratch() as keep_members:
            placed = _with_buckets(sets, settings)
            release(sets)
            full_sets = _build_shingle_sets(texts, placed, settings)
            families = materialize(
                _find_candidate_groups(
                    _prune_hot_buckets(placed, full_sets, settings), settings
                )
            )
            families = broadcast_if_small(families, families.count())
            members = keep_members(full_sets.join(families, "id"))

        edges = _verify_candidate_edges(members, settings).union(
            copies.select("a", "b")
        )
        components = connected_components(edges).toDF("id", "component")
        grouped = signed.join(components, "id", "left").selectExpr(
            "id",
            "n_shingles",
            "coalesce(component, id) AS component_id",
            "coalesce(component = id, true) AS kept",
        )
        return keep(grouped.withColumnRenamed("id", key))


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, of each group of ``near_duplicate_texts``.

    That is the row with the lowest key, and any one of them if that key repeats. All rows with a
    null key stay.
    """
    groups = find_near_duplicate_texts(docs, settings, key=key, text=text)
    keys = groups.where(col(key).isNotNull()).groupBy(key, "kept").count()
    affected = materialize(keys.where("NOT kept OR count > 1").select(key, "kept"))
    release(groups)

    n_affected, n_repeated = affected.agg(count("*"), count_if("kept")).first()
    result = docs.join(
        broadcast_if_small(affected.select(key), n_affected), key, "left_anti"
    )
    if n_repeated:
        repeated = docs.join(affected.where("kept").select(key), key, "left_semi")
        result = result.unionByName(repeated.dropDuplicates([key]))
    return result.select(*map(column_named, docs.columns))
