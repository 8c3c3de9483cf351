"""Incremental maintenance of the two fact tables, with the same results as a full rebuild.

Each fact table tracks the sales, rep and product folders it was built from. Comparing these with
a warehouse's current folders detects changes made by any job since. New sales are added to the
stored facts, and for other changes only the affected facts are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tallyhouse.operators.dimensions import build_key_lookup
from tallyhouse.operators.facts import product_facts, rep_facts, with_average
from tallyhouse.operators.joins import join_summary, look_up
from tallyhouse.operators.records import validate_txns
from tallyhouse.plans.batch_load import extend_products
from tallyhouse.plans.ledger import find_unprocessed_records
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, materialize_with_totals
from tallyhouse.sources.warehouse import WriteTransaction, Edition, Warehouse
from tallyhouse.tables import (
    LINEAGE_COLUMNS,
    PRODUCT_FACTS,
    PRODUCTS,
    REP_FACTS,
    REPS,
    SALES,
    Table,
    union_by_name,
)

FACT_TABLES = (PRODUCT_FACTS, REP_FACTS)

_FACT_INPUT_COLUMNS = {
    **LINEAGE_COLUMNS,
    **{
        name: SALES.columns[name]
        for name in "rep_id pdt_id sale_date quantity total".split()
    },
}
_MAX_IN_LIST_KEYS = 1000


@dataclass(frozen=True)
class _FactSpec:
    """A fact table with its dimension key, additive measures and required dimension columns."""

    table: Table
    member: str
    sums: tuple[str, ...]
    uses: Mapping[Table, tuple[str, ...]]
    build: Callable[..., DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    @property
    def sources(self) -> tuple[Table, ...]:
        return SALES, *self.uses

    @property
    def ahead(self) -> Table:
        """The table of transactions merged into the facts before being loaded as sales."""
        return Table(f"{self.table.name}_ahead", _FACT_INPUT_COLUMNS)

    def seen(self, source: Table) -> Table:
        """Return the table that tracks ``source`` as of the last fact update."""
        return replace(source, name=f"{self.table.name}_from_{source.name}")

    def of(self, sales: DataFrame, source: Edition) -> DataFrame:
        return self.build(sales, *map(source.read, self.uses))

    def remember(self, draft: WriteTransaction, source: Edition) -> None:
        for table in self.sources:
            draft.share(self.seen(table), *source.folders(table))


_FACT_SPECS = {
    PRODUCT_FACTS: _FactSpec(
        PRODUCT_FACTS,
        member="pdt_id",
        sums=("total_sales", "total_units"),
        uses={PRODUCTS: ("product",), REPS: ("territory",)},
        build=product_facts,
        finish=lambda sums: sums,
    ),
    REP_FACTS: _FactSpec(
        REP_FACTS,
        member="rep_id",
        sums=("total_transactions", "total_sold_amount"),
        uses={REPS: ("first_name", "last_name")},
        build=rep_facts,
        finish=with_average,
    ),
}


def _rebuild(source: Edition, draft: WriteTransaction, facts: _FactSpec) -> None:
    draft.replace(facts.table, facts.of(source.read(SALES), source))
    draft.clear(facts.ahead)
    facts.remember(draft, source)


def _with_snapshot_version(
    rows: DataFrame, draft: WriteTransaction, *version_columns: str
) -> DataFrame:
    return rows.withColumns(dict.fromkeys(version_columns, lit(draft.number)))


def _sum_fact_rows(facts: _FactSpec, rows: DataFrame) -> DataFrame:
    """Aggregate the stored and incoming rows into one row per fact."""
    non_key_columns = (*facts.sums, *facts.table.lineage, "average_sold_amount")
    sums = rows.groupBy(
        *(name for name in rows.columns if name not in non_key_columns)
    ).agg(
        *(F.sum(name).alias(name) for name in facts.sums),
        expr("min(zeroifnull(inserted_in)) AS inserted_in"),
        expr("max(touched_in) AS touched_in"),
    )
    return facts.finish(sums)


def _diff_sales(
    source: Edition, draft: WriteTransaction, facts: _FactSpec
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the added and removed sales, without reading unchanged folders."""
    new = source.read_except(SALES, draft.folders(facts.seen(SALES)))
    old = draft.read_except(facts.seen(SALES), source.folders(SALES))
    new, old = (
        None if rows is None else rows.select(*_FACT_INPUT_COLUMNS)
        for rows in (new, old)
    )
    if new is None or old is None:
        return new, old
    differences = map(materialize, (new.exceptAll(old), old.exceptAll(new)))
    return tuple(None if rows.isEmpty() else rows for rows in differences)


@dataclass(frozen=True)
class _DimensionChange:
    """The old and new rows of changed dimension members, and the sales that reference them."""

    key: str
    members: DataFrame
    sales: DataFrame
    all_new: bool


def _in_key_range(key: str, min_key: int, max_key: int) -> Column:
    """Build an inclusive key range predicate that supports Parquet row group pruning.

    Min/max statistics cannot prune a row group with keys on both sides of the range, which a single
    high outlier can cause. An IN list can use dictionary filtering, so short ranges are enumerated.
    """
    if max_key - min_key >= _MAX_IN_LIST_KEYS:
        return col(key).between(min_key, max_key)
    return expr(f"{key} IN ({', '.join(f'{n}L' for n in range(min_key, max_key + 1))})")


def _find_dimension_changes(
    sales: DataFrame, source: Edition, draft: WriteTransaction, facts: _FactSpec
) -> list[_DimensionChange]:
    """Find the rep and product inserts, deletes and updates that affect this fact table."""
    changes = []
    for table, columns in facts.uses.items():
        if source.folders(table) == draft.folders(facts.seen(table)):
            continue
        key, previous = table.key, draft.read(facts.seen(table))
        versions = union_by_name(
            source.read(table).withColumn("present", lit(True)), previous
        )
        counts = versions.groupBy(key, *columns).agg(
            count("*").alias("copies"), count("present").alias("present")
        )
        # A duplicated member has duplicate fact rows, so they cannot be updated incrementally.
        changed, (min_key, max_key, only_insertions) = materialize_with_totals(
            counts.filter("copies = 1 OR present > 1"),
            lowest=f"min({key})",
            highest=f"max({key})",
            only_insertions="every(present = 1)",
        )
        if min_key is not None:
            # New members have the highest keys, so this filter prunes the existing row groups.
            member_sales, existing_members = (
                rows.filter(_in_key_range(key, min_key, max_key)).join(
                    changed, key, "semi"
                )
                for rows in (sales, previous)
            )
            changes.append(
                _DimensionChange(
                    key,
                    changed,
                    member_sales,
                    only_insertions and existing_members.isEmpty(),
                )
            )
    return changes


def _update(source: Edition, draft: WriteTransaction, facts: _FactSpec) -> None:
    if not draft.holds(facts.seen(SALES)):
        _rebuild(source, draft, facts)
        return
    added, removed = _diff_sales(source, draft, facts)
    if added is not None and draft.folders(facts.ahead):
        added = added.join(
            draft.delete(facts.ahead, added.select(*LINEAGE_COLUMNS)),
            list(LINEAGE_COLUMNS),
            "anti",
        )
    all_sales = union_by_name(source.read(SALES), draft.read(facts.ahead))
    changes = _find_dimension_changes(all_sales, source, draft, facts)
    for change in changes:
        if change.all_new:
            added = _include_new_member_sales(added, change)
    if added is not None:
        _add_sales(source, draft, facts, added)

    # Recomputations overwrite whole fact rows, so they run last and can safely overlap.
    for change in changes:
        if not change.all_new:
            _recompute_changed_facts(source, draft, facts, all_sales, change)
    if removed is not None:
        year = F.year("sale_date").alias("year")
        _recompute_member_years(
            source, draft, facts, all_sales, removed.select(facts.member, year)
        )
    facts.remember(draft, source)


def _include_new_member_sales(
    added: DataFrame | None, change: _DimensionChange
) -> DataFrame:
    """Treat sales whose rep or product was missing as added, since no fact includes them yet."""
    member_sales = materialize(change.sales.select(*_FACT_INPUT_COLUMNS))
    if added is None:
        return member_sales
    return union_by_name(
        look_up(added, change.members, change.key, "anti"), member_sales
    )


def _recompute_changed_facts(
    source: Edition,
    draft: WriteTransaction,
    facts: _FactSpec,
    all_sales: DataFrame,
    change: _DimensionChange,
) -> None:
    """Recompute the facts of changed members, or of the regions that reps have left or joined.

    The dimension alone identifies the affected facts, so sales are read only for aggregation.
    """
    if change.key == facts.member:
        _replace_facts(
            draft,
            facts,
            change.members.select(change.key),
            facts.of(change.sales, source),
        )
    else:
        territories = change.members.select("territory").distinct()
        reps = materialize(
            join_summary(source.read(REPS), territories, ["territory"], "semi")
        )
        recomputed = facts.build(all_sales, source.read(PRODUCTS), reps)
        _replace_facts(draft, facts, territories.toDF("region"), recomputed)


def _recompute_member_years(
    source: Edition,
    draft: WriteTransaction,
    facts: _FactSpec,
    all_sales: DataFrame,
    affected: DataFrame,
) -> None:
    """Recompute the facts for each (member, year) pair in ``affected``."""
    grain = [facts.member, "year"]
    year = F.year("sale_date").alias("year")
    stale = materialize(affected.select(grain).distinct())
    sales = join_summary(all_sales.select("*", year), stale, grain, "semi").drop("year")
    recomputed = _with_snapshot_version(facts.of(sales, source), draft, "touched_in")
    draft.rewrite(
        facts.table,
        stale,
        lambda old: union_by_name(join_summary(old, stale, grain, "anti"), recomputed),
    )


def _replace_facts(
    draft: WriteTransaction, facts: _FactSpec, stale: DataFrame, recomputed: DataFrame
) -> None:
    """Replace the facts that match a key in ``stale`` with ``recomputed``, across all years."""
    recomputed, keys = (
        materialize(_with_snapshot_version(recomputed, draft, "touched_in")),
        stale.columns,
    )
    affected = union_by_name(
        join_summary(draft.read(facts.table), stale, keys, "semi"), recomputed
    )
    draft.rewrite(
        facts.table,
        affected,
        lambda old: union_by_name(join_summary(old, stale, keys, "anti"), recomputed),
    )


def _add_sales(
    source: Edition, draft: WriteTransaction, facts: _FactSpec, sales: DataFrame
) -> None:
    changes = _with_snapshot_version(
        facts.of(sales, source), draft, *facts.table.lineage
    )
    draft.merge(facts.table, changes, partial(_sum_fact_rows, facts))


def _subtract_sales(
    removed: DataFrame,
    before: Edition,
    source: Edition,
    draft: WriteTransaction,
    facts: _FactSpec,
) -> None:
    if any(
        draft.folders(facts.seen(table)) != before.folders(table)
        for table in facts.sources
    ):
        return
    measures = (*facts.sums, "average_sold_amount")
    grain = [name for name in facts.table.columns if name not in measures]
    deltas = facts.of(removed, source).select(*grain, struct(*facts.sums).alias("gone"))
    deltas = materialize(deltas.distinct())
    updates = {name: expr(f"{name} - zeroifnull(gone.{name})") for name in facts.sums}
    updates["touched_in"] = expr(f"if(gone IS NULL, touched_in, {draft.number})")

    def subtract_deltas(stored: DataFrame) -> DataFrame:
        return facts.finish(
            join_summary(stored, deltas, grain, "left").withColumns(updates)
        )

    rewritten = draft.rewrite(facts.table, deltas, subtract_deltas)
    # A zero sum is ambiguous: only the sales show whether it should be zero, null or no row at all.
    has_zero_sum = " OR ".join(f"zeroifnull({name}) = 0" for name in facts.sums)
    ambiguous_facts = join_summary(
        rewritten.filter(has_zero_sum), deltas, grain, "semi"
    )
    if not ambiguous_facts.isEmpty():
        all_sales = union_by_name(source.read(SALES), draft.read(facts.ahead))
        _recompute_member_years(source, draft, facts, all_sales, ambiguous_facts)
    facts.remember(draft, source)


def _run_fact_job(
    job: Callable, source: Edition, target: Warehouse, tables: tuple[Table, ...]
) -> Edition:
    specs = [_FACT_SPECS[table] for table in tables or FACT_TABLES]
    source.require(*{table: None for facts in specs for table in facts.sources})
    with target.edit() as draft:
        run_concurrently(
            draft.spark, *(partial(job, source, draft, facts) for facts in specs)
        )
    return target.latest()


def rebuild(source: Edition, target: Warehouse, *tables: Table) -> Edition:
    """Rebuild fact tables (both by default) in ``target`` from all the sales in ``source``."""
    return _run_fact_job(_rebuild, source, target, tables)


def update(source: Edition, target: Warehouse, *tables: Table) -> Edition:
    """Apply changes in ``source`` since the last update to the fact tables (both by default)."""
    return _run_fact_job(_update, source, target, tables)


def subtract(
    removed: DataFrame, before: Edition, after: Edition, target: Warehouse
) -> Edition:
    """Subtract the sales removed between ``before`` and ``after`` from both fact tables.

    A fact table that was not up to date with ``before`` is left for ``update`` to correct.
    """
    return _run_fact_job(
        partial(_subtract_sales, removed, before), after, target, FACT_TABLES
    )


def refresh_facts(
    spark: SparkSession, warehouse_folder: str, facts_folder: str
) -> Edition:
    """Rebuild both fact tables from a warehouse. The two folders may be the same."""
    return rebuild(
        Warehouse(spark, warehouse_folder).latest(), Warehouse(spark, facts_folder)
    )


def _merge(warehouse: Warehouse, raw: DataFrame, facts: _FactSpec) -> None:
    with warehouse.edit() as draft:
        _update(draft.require(*facts.sources), draft, facts)
        unprocessed = find_unprocessed_records(draft, SALES, raw)
        unmerged = unprocessed.join(
            draft.read(facts.ahead), list(LINEAGE_COLUMNS), "anti"
        )
        txns, _ = validate_txns(unmerged, draft.read(REPS))
        if txns.isEmpty():
            return
        if PRODUCTS in facts.uses:
            extend_products(draft, txns)
            facts.remember(draft, draft)
            product_keys = build_key_lookup(draft.read(PRODUCTS), "product", "pdt_id")
            txns = look_up(txns, product_keys, "product", "left")
        else:
            txns = txns.withColumn("pdt_id", lit(None))
        _add_sales(draft, draft, facts, draft.append(facts.ahead, txns))


def merge_product_facts(warehouse: Warehouse, raw: DataFrame) -> None:
    """Merge raw transactions into the product facts, whether or not they are loaded as sales yet.

    New products are added to the dimension. The stored sales are not read, only the years in the
    batch are rewritten, and no record is double-counted, even if it is loaded afterwards.
    """
    _merge(warehouse, raw, _FACT_SPECS[PRODUCT_FACTS])


def merge_rep_facts(warehouse: Warehouse, raw: DataFrame) -> None:
    """Merge raw transactions into the rep facts. See ``merge_product_facts``."""
    _merge(warehouse, raw, _FACT_SPECS[REP_FACTS])


def get_fact_changes(snapshot: Edition, table: Table, since: int) -> DataFrame:
    """Label each fact as ``inserted``, ``updated`` or ``kept`` by merges after version ``since``."""
    return snapshot.read(table, lineage=True).selectExpr(
        *table.columns,
        f"""CASE WHEN inserted_in > {since} THEN 'inserted' WHEN touched_in > {since} THEN 'updated'
                 ELSE 'kept' END AS change""",
    )
