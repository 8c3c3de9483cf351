"""Data quality checks that run on a batch of transactions before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, inline

from tallyhouse.functions.feed_text import us_date, whole_number
from tallyhouse.functions.periods import quarter_index, sale_period
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.records import TXN_FIELDS, content_digest
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import LINEAGE_COLUMNS

_FIELD_PARSERS = {
    "rep_ref": whole_number,
    "sale_date": us_date,
    "qty": whole_number,
    "amount": whole_number,
}
_LOADED_FIELDS = [name for name in TXN_FIELDS if name != "txn_ref"]


def profile_fields(raw_txns: DataFrame) -> DataFrame:
    """Count missing, unparseable and space-padded values per file and field in a single pass."""
    parsed = raw_txns.withColumns(
        {f"{name}_value": parser(name) for name, parser in _FIELD_PARSERS.items()}
    )
    field_exprs = []
    for name in _LOADED_FIELDS:
        non_empty_count = f"count_if({name} != '')"
        parsed_count = (
            f"count({name}_value)" if name in _FIELD_PARSERS else non_empty_count
        )
        padded_count = f"count_if(startswith({name}, ' ') OR endswith({name}, ' '))"
        field_exprs.append(
            f"""struct('{name}' AS field, count(*) AS records, count(*) - {non_empty_count} AS missing,
                       {non_empty_count} - {parsed_count} AS unreadable, {padded_count} AS padded)"""
        )
    profiles = parsed.groupBy("file_name").agg(
        expr(f"array({', '.join(field_exprs)}) AS fields")
    )
    return profiles.select("file_name", inline("fields"))


def _find_candidate_duplicate_files(raw_txns: DataFrame) -> DataFrame:
    """Find files that share a record count and order-independent checksum with another file."""
    checksum = expr(f"bit_xor(xxhash64({', '.join(TXN_FIELDS)})) AS checksum")
    files = raw_txns.groupBy("file_name").agg(expr("count(*) AS records"), checksum)
    duplicates = files.groupBy("records", "checksum").count().filter("count > 1")
    return materialize(
        join_summary(files, duplicates, ["records", "checksum"]).select("file_name")
    )


def _fingerprint_files(raw_txns: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint per file from the SHA-256 of each record and its ordinal."""
    digests = materialize(
        raw_txns.select(
            *LINEAGE_COLUMNS, "arrived_at", content_digest().alias("digest")
        )
    )
    numbered = number_rows(digests, list(LINEAGE_COLUMNS), "n")
    file_offsets = numbered.groupBy("file_name").agg(F.min("n").alias("start"))
    positional_digests = join_summary(numbered, file_offsets, ["file_name"]).withColumn(
        "digest", expr("sha2(digest || string(n - start), 256)")
    )
    xor_exprs = [
        f"bit_xor(bigint(conv(substr(digest, {pos}, 8), 16, 10)))"
        for pos in (1, 9, 17, 25)
    ]
    return positional_digests.groupBy("file_name").agg(
        expr("count(*) AS records"),
        expr("min(arrived_at) AS arrived_at"),
        expr(f"concat_ws(' ', {', '.join(xor_exprs)}) AS fingerprint"),
    )


def find_redelivered_files(raw_txns: DataFrame) -> DataFrame:
    """Find files with the same raw records, in the same order, as one that arrived earlier.

    A cheap checksum filters out nearly all files without shuffling any records, and a strong
    fingerprint compares the remaining candidates. Both use XOR, which supports partial
    aggregation, so a file's records never have to be collected in one task.
    """
    files = _fingerprint_files(
        raw_txns.join(_find_candidate_duplicate_files(raw_txns), "file_name", "semi")
    )
    originals = files.groupBy("records", "fingerprint").agg(
        expr("min(struct(arrived_at, file_name)).file_name AS original_file")
    )
    return (
        join_summary(files, originals, ["records", "fingerprint"])
        .filter("file_name != original_file")
        .select("file_name", "original_file", "records")
    )


def find_country_conflicts(raw_txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Find incoming countries that conflict with a stored customer and would be dropped on load."""
    feed_countries = (
        raw_txns.filter("customer != '' AND country != ''")
        .groupBy("customer", "country")
        .agg(count("*").alias("records"), F.min("file_name").alias("first_file"))
    )
    stored_customers = customers.groupBy("customer").agg(
        expr("min(struct(cus_id, country)) AS stored")
    )
    stored_countries = customers.select("customer", "country").distinct()
    conflicts = feed_countries.join(stored_countries, stored_countries.columns, "anti")
    return join_summary(conflicts, stored_customers, ["customer"]).selectExpr(
        "customer",
        "country AS feed_country",
        "stored.cus_id",
        "stored.country AS stored_country",
        "records",
        "first_file",
    )


def summarize_late_sales(txns: DataFrame) -> DataFrame:
    """Aggregate typed transactions that arrived after quarter end, by quarter and quarters late."""
    daily_totals = txns.groupBy(
        "sale_date", expr("date(arrived_at) AS arrival_day")
    ).agg(count("sale_date").alias("records"), F.sum("total").alias("total"))
    quarters_late = quarter_index("arrival_day") - quarter_index("sale_date")
    return (
        daily_totals.groupBy(*sale_period(), quarters_late.alias("quarters_late"))
        .agg(
            F.sum("records").alias("records"),
            F.sum("total").alias("total_amount"),
            F.max(datediff("arrival_day", "sale_date")).alias("max_days_late"),
        )
        .filter("quarters_late > 0")
    )
