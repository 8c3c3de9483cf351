"""Run the warehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.catalog import QUERIES
from tallyhouse.operators.records import flatten_reps, flatten_txns
from tallyhouse.plans import (
    answers,
    batch_load,
    exchange,
    fact_tables,
    full_load,
    report,
)
from tallyhouse.plans.back_out import back_out_files
from tallyhouse.plans.database_report import write_database_report
from tallyhouse.plans.update_cycle import run_update_cycle
from tallyhouse.session import start_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.feed_folder import FeedFolder, tune_for_small_files
from tallyhouse.sources.lake import REP_RECORDS_SCHEMA, TXN_RECORDS_SCHEMA
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.warehouse import Edition, Warehouse
from tallyhouse.streaming.ingest import ingest_xml
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.tables import (
    CUSTOMERS,
    PRODUCT_FACTS,
    PRODUCTS,
    QUARANTINE,
    REP_FACTS,
    REPS,
    SALES,
    Table,
)

_LOADED_TABLES = (REPS, PRODUCTS, CUSTOMERS, SALES, QUARANTINE)


def _show_counts(snapshot: Edition, *tables: Table) -> None:
    report.row_counts(snapshot, *tables).show(truncate=False)


def _load_database_config(spark: SparkSession, connection_file: str) -> Database:
    """Read ``url`` and JDBC properties from a JSON file, keeping credentials out of CLI args."""
    properties = json.loads(SharedPath(spark, connection_file).read_text())
    return Database(spark, properties.pop("url"), properties)


def load(spark: SparkSession, feed: str, warehouse: str) -> None:
    """Overwrite the warehouse tables from the feed directory, quarantining invalid records."""
    _show_counts(full_load.load_feed(spark, feed, warehouse), *_LOADED_TABLES)


def load_strictly(spark: SparkSession, feed: str, warehouse: str) -> int:
    """Load only if the entire feed directory passes validation; otherwise exit with status 1."""
    checks = full_load.load_feed_strictly(spark, feed, warehouse).read(
        full_load.LOAD_CHECKS
    )
    checks.show()
    return 0 if checks.first().published else 1


def append(spark: SparkSession, feed: str, warehouse: str) -> None:
    """Incrementally load new transaction files from the feed directory."""
    batch_load.load_new_xml(spark, feed, warehouse)
    _show_counts(Warehouse(spark, warehouse).latest(), *_LOADED_TABLES)


def aggregate(spark: SparkSession, warehouse: str, facts: str) -> None:
    """Rebuild both fact tables from the sales table, falling back to the sales extract."""
    source = Warehouse(spark, warehouse).latest()
    if source.holds(exchange.SALES_EXTRACT) and not source.holds(SALES):
        source = exchange.extracted(source)
    _show_counts(
        fact_tables.rebuild(source, Warehouse(spark, facts)), PRODUCT_FACTS, REP_FACTS
    )


def update_facts(spark: SparkSession, warehouse: str, facts: str) -> None:
    """Incrementally update both fact tables with changes from the warehouse."""
    updated = fact_tables.update(
        Warehouse(spark, warehouse).latest(), Warehouse(spark, facts)
    )
    _show_counts(updated, PRODUCT_FACTS, REP_FACTS)


def cycle(
    spark: SparkSession, warehouse: str, facts: str, txns: str, reps: str
) -> None:
    """Apply Parquet batches of transactions and rep changes, and update the fact tables."""
    raw_txns = flatten_txns(spark.read.schema(TXN_RECORDS_SCHEMA).parquet(txns))
    raw_reps = flatten_reps(spark.read.schema(REP_RECORDS_SCHEMA).parquet(reps))
    targets = Warehouse(spark, warehouse), Warehouse(spark, facts)
    _show_counts(
        run_update_cycle(*targets, raw_txns, raw_reps), PRODUCT_FACTS, REP_FACTS
    )


def back_out(spark: SparkSession, warehouse: str, facts: str, files: list[str]) -> None:
    """Delete the sales loaded from the given feed files, and update both fact tables."""
    file_names = spark.createDataFrame(zip(files), "file_name string")
    updated = back_out_files(
        Warehouse(spark, warehouse), Warehouse(spark, facts), file_names
    )
    _show_counts(updated, PRODUCT_FACTS, REP_FACTS)


def ask(
    spark: SparkSession,
    warehouse: str,
    *,
    product: str,
    region: str,
    year: int,
    quarters_year: int | None = None,
    rep_id: int | None = None,
    cus_id: int | None = None,
    pdt_id: int | None = None,
    facts: str | None = None,
) -> None:
    """Run the predefined queries and list selected sales, reusing the facts directory if given."""
    snapshot = Warehouse(spark, warehouse).latest()
    fact_warehouse = Warehouse(spark, facts) if facts else Warehouse.in_scratch(spark)
    query_params = answers.Enquiry(product, region, year, quarters_year or year)
    answers.ask(snapshot, fact_warehouse, query_params, rep_id, cus_id, pdt_id).show(
        truncate=False
    )


def write_report(spark: SparkSession, facts: str, output: str) -> None:
    """Write the sales report's four data sets from the fact tables."""
    report.write_report(spark, facts, output).read(report.TOP_REPS).show(truncate=False)


def run_all(spark: SparkSession, feed: str, warehouse: str, output: str) -> None:
    """Load, aggregate and write the report."""
    report.feed_to_report(spark, feed, warehouse, output).read(report.TOP_REPS).show(
        truncate=False
    )


def publish(spark: SparkSession, facts: str, connection_file: str) -> None:
    """Replace both fact tables in a reporting database."""
    exchange.publish_facts(
        Warehouse(spark, facts).latest(), _load_database_config(spark, connection_file)
    )


def extract(spark: SparkSession, connection_file: str, warehouse: str) -> None:
    """Extract sales, their reps, and products from a database into the warehouse."""
    target = Warehouse(spark, warehouse)
    exchange.extract_sales(_load_database_config(spark, connection_file), target)
    _show_counts(target.latest(), exchange.SALES_EXTRACT)


def aggregate_database(
    spark: SparkSession,
    source_file: str,
    reporting_file: str,
    sales_query: str | None = None,
    reps_query: str | None = None,
    products_query: str | None = None,
) -> None:
    """Build both fact tables from one database's tables or queries, and publish them to another."""
    queries = {
        SALES.name: sales_query,
        REPS.name: reps_query,
        PRODUCTS.name: products_query,
    }
    source_db = _load_database_config(spark, source_file)
    reporting_db = _load_database_config(spark, reporting_file)
    for name, count in exchange.aggregate_between(
        source_db, reporting_db, queries
    ).items():
        print(f"{name}: {count} rows")


def report_database(
    spark: SparkSession,
    connection_file: str,
    output: str,
    *,
    product: str,
    region: str,
    year: int,
    quarters_year: int | None = None,
) -> None:
    """Write the report and predefined query results from a reporting database's fact tables."""
    query_params = answers.Enquiry(product, region, year, quarters_year or year)
    database = _load_database_config(spark, connection_file)
    target = Warehouse(spark, output)
    write_database_report(database, target, query_params).read(report.TOP_REPS).show(
        truncate=False
    )


def watch(
    spark: SparkSession, feed: str, warehouse: str, interval: str | None = None
) -> None:
    """Stage new transaction files once, or continuously at a trigger interval like '1 minute'."""
    sink = WarehouseSink(Warehouse(spark, warehouse), interval)
    with tune_for_small_files(spark):
        ingest_xml(FeedFolder(spark, feed), sink).awaitTermination()


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data directory; preview the result or write it to a new directory."""
    result = QUERIES[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


_COMMANDS = (
    load,
    load_strictly,
    append,
    aggregate,
    update_facts,
    cycle,
    back_out,
    ask,
    write_report,
    run_all,
    publish,
    extract,
    aggregate_database,
    report_database,
    watch,
    query,
)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    required = parameter.default is parameter.empty
    if required and parameter.kind is not parameter.KEYWORD_ONLY:
        nargs = "+" if parameter.annotation.startswith("list") else None
        parser.add_argument(
            name, nargs=nargs, choices=sorted(QUERIES) if name == "name" else None
        )
    else:
        arg_type = int if parameter.annotation.startswith("int") else str
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, required=required
        )


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per function, mapping its parameters after ``spark`` to arguments."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    return args.pop("command")(start_session(), **args) or 0
