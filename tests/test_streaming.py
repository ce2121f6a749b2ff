"""Streaming jobs over tables delivered as several files, with a restart mid-way.

Each table is split into consecutive files (arriving in order), read one
file per micro-batch, and the query is stopped after the first files and
restarted from its checkpoint when the rest arrive. Final results must
equal the batch reports, or a brute-force pass over the rows in order.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from ledgerline import jobs
from ledgerline.operators.replace_by_key import COMPACT_EVERY, ReplaceByKeyTable
from ledgerline.schemas import DAILY_ROLLUP, TABLES
from ledgerline.streaming import jobs as streams
from ledgerline.streaming.sources import table_stream
from tests.conftest import assert_same_rows, data_folder, duck

PARTS = 4


def deliver(source_folder, name, target, parts):
    """Write table ``name`` as ``parts`` consecutive files; return a function adding them."""
    table = pq.read_table(os.path.join(data_folder(source_folder), f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    os.makedirs(target, exist_ok=True)

    def add(first, last):
        for i in range(first, last):
            path = os.path.join(target, f"{name}-{i:05d}.parquet")
            pq.write_table(table.slice(i * size, size), path)
            stamp = 1_700_000_000 + i * 10
            os.utime(path, (stamp, stamp))
    return add


def run_in_two_goes(spark, scratch, name, start_query, folder="odd"):
    """Deliver half the files, run, stop; deliver the rest, restart from the checkpoint."""
    src = os.path.join(scratch, "incoming")
    add = deliver(folder, name, src, PARTS)
    checkpoint = os.path.join(scratch, "checkpoint")
    add(0, PARTS // 2)
    streams.run_to_end(start_query(table_stream(spark, src, name, 1), checkpoint))
    add(PARTS // 2, PARTS)
    streams.run_to_end(start_query(table_stream(spark, src, name, 1), checkpoint))


def test_category_counts(spark, scratch_dir):
    store = ReplaceByKeyTable(spark, os.path.join(scratch_dir, "store"), "category", streams.CATEGORY_COUNTS)
    run_in_two_goes(spark, scratch_dir, "tx_logs",
                    lambda s, cp: streams.category_counts_stream(s, store, cp))
    want = duck("odd").execute("SELECT category, count(*) FROM tx_logs GROUP BY 1").fetchall()
    assert_same_rows(store.visible().drop("load_seq").collect(), want)


def test_logs_per_transaction(spark, scratch_dir):
    store = ReplaceByKeyTable(spark, os.path.join(scratch_dir, "store"), "transaction_id", streams.LOG_COUNTS)
    run_in_two_goes(spark, scratch_dir, "tx_logs",
                    lambda s, cp: streams.logs_per_transaction_stream(s, store, cp))
    want = duck("odd").execute("SELECT transaction_id, count(log_id) FROM tx_logs "
                               "WHERE transaction_id IS NOT NULL GROUP BY 1").fetchall()
    assert_same_rows(store.visible().drop("load_seq").collect(), want)


def test_daily_rollup_upserts_touched_dates(spark, scratch_dir):
    from ledgerline.plans.transactions import DAILY_FRAUD_ROLLUP_SQL
    store = ReplaceByKeyTable(spark, os.path.join(scratch_dir, "store"), "transaction_date", DAILY_ROLLUP)
    run_in_two_goes(spark, scratch_dir, "payment_tx",
                    lambda s, cp: streams.daily_rollup_stream(s, store, cp))
    got = store.visible().drop("load_seq").select(*streams.ROLLUP_COLUMNS).collect()
    assert_same_rows(got, duck("odd").execute(DAILY_FRAUD_ROLLUP_SQL).fetchall())
    # Dates were written by several batches, yet each is visible once.
    assert store.stored_rows().select("load_seq").distinct().count() > 1


def test_order_status_totals(spark, scratch_dir):
    from ledgerline.plans.orders import PAYMENT_STATUS_SUMMARY_SQL
    store = ReplaceByKeyTable(spark, os.path.join(scratch_dir, "store"), "payment_status", streams.STATUS_TOTALS)
    run_in_two_goes(spark, scratch_dir, "shop_orders",
                    lambda s, cp: streams.order_status_totals_stream(s, store, cp))
    got = streams.order_status_totals(store).collect()
    assert_same_rows(got, duck("odd").execute(PAYMENT_STATUS_SUMMARY_SQL).fetchall())


def test_orphan_alerts_match_orphan_logs(spark, scratch_dir):
    tx = spark.read.parquet(data_folder("odd") + "/payment_tx.parquet")
    sink = os.path.join(scratch_dir, "alerts")
    run_in_two_goes(spark, scratch_dir, "tx_logs",
                    lambda s, cp: streams.orphan_log_alerts_stream(s, tx, sink, cp, os.path.join(scratch_dir, "ids")))
    want = duck("odd").execute(
        "SELECT log_id, transaction_id, timezone('UTC', event_time), category, "
        "CASE WHEN transaction_id IS NULL THEN 'null_key' ELSE 'unknown_transaction' END "
        "FROM tx_logs l WHERE transaction_id IS NULL OR NOT EXISTS "
        "(SELECT 1 FROM payment_tx t WHERE t.transaction_id = l.transaction_id)").fetchall()
    assert_same_rows(spark.read.parquet(sink).collect(), want)


def test_log_dedup_keeps_first_arrival_within_one_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    deliver("odd", "tx_logs", src, PARTS)(0, PARTS)
    out = os.path.join(scratch_dir, "out")
    streams.run_to_end(streams.log_dedup_stream(table_stream(spark, src, "tx_logs"), out,
                                                os.path.join(scratch_dir, "cp")))
    rows = pq.read_table(os.path.join(data_folder("odd"), "tx_logs.parquet")).to_pylist()
    passed, ids = [], set()
    for r in rows:
        if r["log_id"] is None or r["log_id"] not in ids:
            passed.append(tuple(r.values()))
            if r["log_id"] is not None:
                ids.add(r["log_id"])
    assert_same_rows(spark.read.parquet(out).drop("batch_id").collect(), passed)


def test_log_dedup_keeps_first_arrival(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    run_in_two_goes(spark, scratch_dir, "tx_logs",
                    lambda s, cp: streams.log_dedup_stream(s, out, cp))
    rows = pq.read_table(os.path.join(data_folder("odd"), "tx_logs.parquet")).to_pylist()
    passed, ids = [], set()
    for r in rows:
        if r["log_id"] is None or r["log_id"] not in ids:
            passed.append(tuple(r.values()))
            if r["log_id"] is not None:
                ids.add(r["log_id"])
    got = spark.read.parquet(out).drop("batch_id").collect()
    assert_same_rows(got, passed)


def test_log_dedup_reads_only_the_files_of_each_batch(spark, scratch_dir):
    src, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "cp"))
    os.makedirs(src)
    for batch in range(4):
        rows = [(f"L{i}", "T", None, "c", f"first in {batch}") for i in range(batch * 10 + 10)] + [(None, "T", None, "c", "")]
        pq.write_table(spark.createDataFrame(rows, TABLES["tx_logs"]).toArrow(), f"{src}/tx_logs-{batch}.parquet")
        query = streams.log_dedup_stream(table_stream(spark, src, "tx_logs", 1), out, checkpoint)
        streams.run_to_end(query)
        assert query.lastProgress["numInputRows"] == len(rows)
    got = spark.read.parquet(out).groupBy("batch_id", "message").count().collect()
    assert sorted(map(tuple, got)) == sorted(
        [(b, f"first in {b}", 10) for b in range(4)] + [(b, "", 1) for b in range(4)])


def test_unlogged_payments_equal_the_batch_answer(spark, scratch_dir):
    folders = {name: os.path.join(scratch_dir, name) for name in ("payment_tx", "tx_logs")}
    add = {name: deliver("odd", name, folder, PARTS) for name, folder in folders.items()}
    closing, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("closing", "out", "cp"))

    def run():
        streams.run_to_end(streams.unlogged_payments_stream(
            table_stream(spark, folders["payment_tx"], "payment_tx", 1), table_stream(spark, folders["tx_logs"], "tx_logs", 1),
            closing, out, checkpoint))

    # Payments arrive in two goes, and most logs long after them.
    for payments, logs in (((0, 2), (3, 4)), ((2, PARTS), (0, 3))):
        add["payment_tx"](*payments)
        add["tx_logs"](*logs)
        run()
    assert spark.read.schema(TABLES["payment_tx"]).parquet(out).count() == 0
    for _ in range(2):  # closing again changes nothing
        streams.close_streams(spark, closing)
        run()
    got = spark.read.schema(TABLES["payment_tx"]).parquet(out).drop("batch_id").collect()
    assert_same_rows(got, duck("odd").execute(streams.UNLOGGED_PAYMENTS_SQL).fetchall())


def test_unlogged_payments_come_out_while_the_streams_run(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    day, written = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), []
    edges = {"start": 0, "last": 7 * 86400 - 1, "late": 7 * 86400, "early": -1}
    for batch in range(3):
        now = day + dt.timedelta(days=40 * batch)
        payments = [(f"{name}{batch}", "u", 1.0, "USD", now.date(), 0) for name in [*edges, "none"]] + [
            (None, "u", 2.0, None, now.date(), None), (f"undated{batch}", "u", 1.0, "USD", None, 0)]
        logs = [("L", f"{name}{batch}", now + dt.timedelta(seconds=s), "c", "") for name, s in edges.items()] + [("L", None, None, "c", "")]
        for name, rows in (("payment_tx", payments), ("tx_logs", logs)):
            pq.write_table(spark.createDataFrame(rows, TABLES[name]).toArrow(), f"{src}/{name}-{batch}.parquet")
        streams.run_to_end(streams.unlogged_payments_stream(
            table_stream(spark, src, "payment_tx"), table_stream(spark, src, "tx_logs"), f"{scratch_dir}/closing",
            f"{scratch_dir}/out", f"{scratch_dir}/cp", lateness="10 days"))
        written.append(spark.read.schema(TABLES["payment_tx"]).parquet(f"{scratch_dir}/out"))
        written[-1] = sorted((str(r.transaction_id), r.transaction_date) for r in written[-1].collect())
    want = [[(name, (day + dt.timedelta(days=40 * b)).date()) for b in range(n)
             for name in ("None", f"early{b}", f"late{b}", f"none{b}")] for n in range(3)]
    assert written == [sorted(rows) for rows in want]


def test_waiting_rows_follow_the_days_with_logs(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    payments = [(f"t{i}", "u", 1.0, "USD", day.date(), 0) for i in range(200)]
    logs = [("L", f"t{i}", day + dt.timedelta(hours=h), "c", "") for i in range(200) for h in (0, 5, 9)]
    for name, rows in (("payment_tx", payments), ("tx_logs", logs)):
        pq.write_table(spark.createDataFrame(rows, TABLES[name]).toArrow(), f"{src}/{name}.parquet")
    query = streams.unlogged_payments_stream(
        table_stream(spark, src, "payment_tx"), table_stream(spark, src, "tx_logs"), f"{scratch_dir}/closing",
        f"{scratch_dir}/out", f"{scratch_dir}/cp")
    streams.run_to_end(query)
    # A payment, a day with logs, and the same day in one block or two.
    assert sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"]) <= 4 * 200


def _brute_force_windows(rows, lateness):
    counts, m, timeless, dropped = {}, None, 0, 0
    for r in rows:
        t = r["event_time"]
        late = t is None
        if not late and m is not None:
            start = t.replace(minute=0, second=0, microsecond=0)
            late = start + dt.timedelta(hours=1) <= m - lateness
        if t is None:
            timeless += 1
        elif late:
            dropped += 1
        else:
            start = t.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0,
                                                          tzinfo=None)
            cat = r["category"].strip().lower() if r["category"] is not None else None
            counts[(start, cat)] = counts.get((start, cat), 0) + 1
        if t is not None:
            m = t if m is None else max(m, t)
    return counts, timeless, dropped


@pytest.mark.parametrize("parts, per_batch", [(1, 1), (PARTS, 1), (PARTS, None)])
def test_hourly_windows_follow_the_per_row_lateness_rule(spark, scratch_dir, parts, per_batch):
    src = os.path.join(scratch_dir, "incoming")
    deliver("odd", "tx_logs", src, parts)(0, parts)
    root = os.path.join(scratch_dir, "windows")
    streams.run_to_end(streams.hourly_windows_stream(
        table_stream(spark, src, "tx_logs", per_batch), root, os.path.join(scratch_dir, "cp")))
    rows = pq.read_table(os.path.join(data_folder("odd"), "tx_logs.parquet")).to_pylist()
    counts, timeless, dropped = _brute_force_windows(rows, dt.timedelta(days=2))
    got = streams.hourly_windows_result(spark, root).collect()
    assert_same_rows(got, [(*k, v) for k, v in counts.items()])
    told = streams.hourly_windows_dropped_count(spark, root).collect()
    assert [tuple(r) for r in told] == [(timeless, dropped, sum(counts.values()))]
    assert dropped > 0 and timeless > 0 and timeless + dropped + sum(counts.values()) == len(rows)


def test_many_batches_keep_few_rows_per_key(spark, scratch_dir):
    store = ReplaceByKeyTable(spark, os.path.join(scratch_dir, "store"), "category", streams.CATEGORY_COUNTS)
    for batch in range(2 * COMPACT_EVERY + 3):
        rows = [("a", batch), (None, 2 * batch)] + [("b", 7)] * (batch == 1)
        for _ in range(1 + (batch == COMPACT_EVERY)):  # a replayed batch replaces itself, right after a compaction too
            store.upsert(spark.createDataFrame(rows, streams.CATEGORY_COUNTS), batch)
    assert store.stored_rows().where("category = 'a'").count() <= COMPACT_EVERY + 1
    last = 2 * COMPACT_EVERY + 2
    assert_same_rows(store.visible().drop("load_seq").collect(), [("a", last), (None, 2 * last), ("b", 7)])


STREAM_JOBS = [name for name in dir(jobs) if name.startswith("stream_")] + ["hourly_windows_dropped_count",
                                                                            "unlogged_payments_stream"]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_tables_stored_as_folders_stream_alike(spark, scratch_dir, name):
    tables = ("tx_logs", "payment_tx", "shop_orders", "rollup_batches")
    for table in tables:
        rows = spark.read.parquet(os.path.join(data_folder("odd"), f"{table}.parquet"))
        # Files hold consecutive rows, so arrival order is that of the single file.
        pieces = pq.read_table(os.path.join(data_folder("odd"), f"{table}.parquet"))
        os.makedirs(f"{scratch_dir}/whole/{table}.parquet")
        for i in range(3):
            size = -(-pieces.num_rows // 3)
            path = f"{scratch_dir}/whole/{table}.parquet/part-{i}.parquet"
            pq.write_table(pieces.slice(i * size, size), path)
            os.utime(path, (1_700_000_000, 1_700_000_000))
        rows.limit(0).write.parquet(f"{scratch_dir}/empty/{table}.parquet")
    job = getattr(jobs, name)
    assert_same_rows(job(spark, f"{scratch_dir}/whole").collect(), job(spark, data_folder("odd")).collect())
    none = job(spark, f"{scratch_dir}/empty").collect()
    assert [tuple(r) for r in none] == ([(0, 0, 0)] if name == "hourly_windows_dropped_count" else [])


def test_a_continuously_triggered_query_keeps_counts_current(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    add = deliver("odd", "tx_logs", src, PARTS)
    add(0, PARTS)
    store = ReplaceByKeyTable(spark, os.path.join(scratch_dir, "store"), "category", streams.CATEGORY_COUNTS)
    query = streams.category_counts_stream(table_stream(spark, src, "tx_logs", 1), store,
                                           os.path.join(scratch_dir, "cp"),
                                           trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    want = duck("odd").execute("SELECT category, count(*) FROM tx_logs GROUP BY 1").fetchall()
    assert_same_rows(store.visible().drop("load_seq").collect(), want)
