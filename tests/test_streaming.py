import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.records import TXN_FIELDS, flatten_reps, flatten_txns
from tallyhouse.plans.batch_load import load_new_files
from tallyhouse.sources.feed_folder import TXN_FEED
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sql_specs import load_sql_spec
from tallyhouse.streaming import ingest, pending, queries, totals
from tallyhouse.streaming.replay import replay_files, replay_records
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.tables import CUSTOMERS, PRODUCTS, QUARANTINE, REPS, SALES
from tests import by_hand
from tests.support import assert_same_rows, rows, sql, write_lake

FIELDS = ", ".join(TXN_FIELDS)
DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {FIELDS} FROM ({load_sql_spec('raw_txns')})"


def test_malformed_and_empty_files_are_quarantined_once(spark, lake):
    warehouse = Warehouse.in_scratch(spark)
    start_query = partial(ingest.ingest_xml, sink=WarehouseSink(warehouse))
    replay_files(start_query, TXN_FEED, lake.txn_files)
    quarantined = [row.file_name for row in warehouse.read(QUARANTINE).collect()]
    assert sorted(quarantined) == sorted(by_hand.raw_txns(lake.folder)[1])
    assert warehouse.latest().last_batches == {ingest.STAGED_TXNS.name: 2}


def test_deduplication_emits_each_record_once_with_a_source_position(spark, data_dir):
    deduplicated = rows(queries.stream_drop_redelivered(spark, data_dir))
    assert_same_rows(
        [row[:9] for row in deduplicated], sql(data_dir, DISTINCT_RECORDS_SQL)
    )
    source_sql = f"SELECT {FIELDS}, file_name, pos FROM ({load_sql_spec('raw_txns')})"
    assert set(deduplicated) <= set(sql(data_dir, source_sql))


def test_streamed_sales_get_consecutive_keys_and_one_key_per_name(spark, data_dir):
    loaded = queries.stream_warehouse_load(spark, data_dir).collect()
    columns = "file_name pos rep_id customer product sale_date quantity total".split()
    expected = sql(
        data_dir, f"SELECT {', '.join(columns)} FROM ({load_sql_spec('accepted_txns')})"
    )
    assert_same_rows([tuple(row[name] for name in columns) for row in loaded], expected)

    [(max_txn_id,)] = sql(data_dir, "SELECT coalesce(max(txn_id), 0) FROM stored_sales")
    assert sorted(row.txn_id - max_txn_id for row in loaded) == list(
        range(1, len(loaded) + 1)
    )
    for dim, key_col in [("customer", "cus_id"), ("product", "pdt_id")]:
        stored = sql(
            data_dir,
            f"SELECT {dim}, {key_col} FROM stored_{dim}s ORDER BY {key_col} DESC",
        )
        min_keys = dict(stored) | {None: None}
        pairs = {(row[dim], row[key_col]) for row in loaded}
        assert len(pairs) == len(dict(pairs)) == len({key for _, key in pairs})
        for value, key in pairs:
            assert key == min_keys[value] if value in min_keys else key > stored[0][1]


def test_streamed_rows_are_immutable_and_not_reloaded(lake):
    warehouse, snapshots = lake.writable_copy(), []

    def start_query(stream):
        snapshots.append(warehouse.latest())
        return ingest.load_transactions(stream, WarehouseSink(warehouse))

    replay_records(start_query, flatten_txns(lake.txn_records))
    assert snapshots[-1].number > snapshots[0].number
    for table in (PRODUCTS, CUSTOMERS, SALES):
        assert snapshots[-1].read(table).exceptAll(warehouse.read(table)).isEmpty()

    final_snapshot = warehouse.latest()
    load_new_files(warehouse, flatten_txns(lake.txn_records))
    assert warehouse.latest().number == final_snapshot.number


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            totals.keep_product_totals,
            totals.PRODUCT_TOTALS,
            load_sql_spec("stream_product_facts"),
        ),
        (totals.keep_leaderboard, totals.LEADERBOARD, load_sql_spec("stream_top_reps")),
        (totals.monitor_feed, totals.FEED_DAYS, load_sql_spec("stream_feed_monitor")),
        (ingest.drop_redelivered, ingest.DISTINCT_TXNS, DISTINCT_RECORDS_SQL),
    ],
    ids=["product totals", "leaderboard", "monitor", "distinct"],
)
def test_crash_recovery_neither_loses_nor_duplicates_rows(
    lake, monkeypatch, job, table, statement, after_publishing
):
    warehouse = lake.writable_copy()
    original_create = SharedPath.create

    def failing_create(path, text):
        if after_publishing:
            original_create(path, text)
        raise OSError("power cut")

    def crash_and_restart(stream):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(SharedPath, "create", failing_create)
            job(stream, WarehouseSink(warehouse)).awaitTermination()
        return job(stream, WarehouseSink(warehouse))

    replay_records(crash_and_restart, flatten_txns(lake.txn_records), instalments=2)
    assert_same_rows(
        warehouse.read(table).drop("file_name", "pos"), sql(lake.folder, statement)
    )


def test_leaderboard_includes_sales_received_before_reps_are_loaded(spark, lake):
    warehouse = Warehouse.in_scratch(spark)
    reps = iter([None, lake.reps.limit(0), lake.reps])

    def start_query(stream):
        if (reps_df := next(reps)) is not None:
            with warehouse.edit() as tx:
                tx.replace(REPS, reps_df)
        return totals.keep_leaderboard(stream, WarehouseSink(warehouse))

    replay_records(start_query, flatten_txns(lake.txn_records))
    expected = sql(lake.folder, load_sql_spec("stream_top_reps"))
    assert_same_rows(warehouse.read(totals.LEADERBOARD), expected)


def test_folder_count_stays_bounded_over_many_micro_batches(spark, tmp_path):
    input_df = spark.range(0, 30, 1, 30).selectExpr("string(id) AS product")
    input_df.write.parquet(str(tmp_path / "in"))
    reader = spark.readStream.schema("product string").option("maxFilesPerTrigger", 1)
    warehouse = Warehouse.in_scratch(spark)
    folder_counts = []

    def write_batch(tx, batch_df):
        folder_counts.append(len(tx.folders(PRODUCTS)))
        next_key = tx.highest_key(PRODUCTS) + 1
        tx.append(PRODUCTS, batch_df.selectExpr("*", f"{next_key} AS pdt_id"))

    stream = reader.parquet(str(tmp_path / "in"))
    WarehouseSink(warehouse).start("products", stream, write_batch).awaitTermination()
    keys, names = zip(*rows(warehouse.read(PRODUCTS)))
    assert len(folder_counts) == 30 and max(folder_counts) <= 6
    assert sorted(keys) == list(range(1, 31)) and len(set(names)) == 30


def test_running_stream_releases_pending_sale_when_its_rep_arrives(spark, tmp_path):
    def make_ts(day):
        return datetime.datetime(2023, 1, day)

    lake = Lake(
        spark,
        write_lake(
            tmp_path / "lake",
            txn_records=[("t", 1, make_ts(5), "1", "40", None, None, None)],
            rep_records=[
                ("r", day, make_ts(day), "r40", None, None, None) for day in (7, 9)
            ],
        ),
    )
    txns = flatten_txns(lake.txn_records)
    reps = flatten_reps(lake.rep_records)
    txns.write.parquet(str(tmp_path / "txns"))
    reps.limit(0).write.parquet(str(tmp_path / "reps"))
    warehouse = Warehouse.in_scratch(spark)
    query = pending.match_pending_reps(
        spark.readStream.schema(txns.schema).parquet(str(tmp_path / "txns")),
        spark.readStream.schema(reps.schema).parquet(str(tmp_path / "reps")),
        WarehouseSink(warehouse, interval="100 milliseconds"),
    )

    def add_rep_and_get_status(day):
        reps.filter(f"pos = {day}").write.parquet(str(tmp_path / "reps"), mode="append")
        query.processAllAvailable()
        return rows(
            pending.get_held_sales(warehouse.latest()).select("status", "released_at")
        )

    try:
        assert add_rep_and_get_status(0) == [("waiting", None)]
        assert add_rep_and_get_status(9) == [("released", make_ts(9))]
        assert add_rep_and_get_status(7) == [("released", make_ts(7))]
    finally:
        query.stop()
