"""The warehouse runs and the behaviour reports on small hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import logs, orders, transactions, warehouse
from tests.conftest import assert_same_rows

D, T = dt.date, dt.datetime

# Deliveries made up for the test, with damaged lines.
TRANSACTIONS = """transaction_id,user_id,amount,currency,transaction_date,is_fraud\r
t1,u1,10.00,USD,2024-01-01,0\r
t2,u1,5.50,USD,2024-01-01,1\r
t3,u2,,EUR,2024-01-02,0

t4,u2,many,"EUR",2024-01-03,0
t5,u2,1.00,usd,someday,0
"""
LOGS = "log_id\ttransaction_id\tevent_time\tcategory\tmessage\nl1\tt1\t2024-01-01 10:00:00\tlogin\tok\n" \
       "l2\tt1\t2024-01-01 10:00:05\tlogin\n"
ORDERS = ["o1,7,2024-02-01,paid,20.00\no2,8,2024-02-01,paid\n", "o3,8,2024-02-02,pending,5.25\n\n"]
ITEMS = "i1,o1,Pen,2,10.00\ni2,o3,Pen,1,5.25\ni3,o9,Ink,1,1.00\ni4,o1,Ink,-1,1.00\n"


@pytest.fixture
def deliver(tmp_path):
    def write(name, *files):
        for number, text in enumerate(files):
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / f"part{number}.txt").write_text(text, newline="")
        return str(tmp_path / name)
    return write


def test_payments_run(spark, deliver, scratch_dir):
    out = warehouse.payments_run(spark, deliver("tx", TRANSACTIONS), deliver("logs", LOGS), scratch_dir,
                                 "tx_of_test", "logs_of_test")
    assert_same_rows(out.collect(), [
        ("agg_currency", "USD", 2, 15.5), ("agg_currency", "EUR", 2, None),
        ("agg_fraud", "0", 4, 11.0), ("agg_fraud", "1", 1, 5.5),
        ("agg_daily", "2024-01-01", 2, 15.5), ("agg_daily", "2024-01-02", 1, None),
        ("agg_daily", "2024-01-03", 1, None), ("agg_daily", None, 1, 1.0),
        ("agg_top_categories", "login", 2, None), ("tx_daily_agg", "2024-01-01", 2, 15.5)])
    assert spark.newSession().table("tx_of_test").count() == 5
    assert spark.read.parquet(f"{scratch_dir}/rejected").count() == 3


def test_orders_run(spark, deliver, scratch_dir):
    out = warehouse.orders_run(spark, deliver("orders", *ORDERS), deliver("items", ITEMS), scratch_dir,
                               "orders_of_test", "items_of_test")
    assert_same_rows(out.collect(), [
        ("payment_status_summary", "paid", 1, 20.0), ("payment_status_summary", "pending", 1, 5.25),
        ("status_item_summary", "paid", 1, 20.0), ("status_item_summary", "pending", 1, 5.25),
        ("daily_orders", "2024-02-01", 1, 20.0), ("daily_orders", "2024-02-02", 1, 5.25),
        ("top_users", "7", 1, 20.0), ("top_users", "8", 1, 5.25), ("top_products", "Pen", 2, 20.0)])
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_orders_of_test").collect()
    assert [(r["source_file"][-9:], r["line_no"]) for r in rejected] == [("part0.txt", 2)]


def test_runs_on_empty_deliveries(spark, deliver, scratch_dir):
    nothing = deliver("nothing", "")
    out = warehouse.payments_run(spark, nothing, nothing, scratch_dir, "tx_of_test", "logs_of_test")
    assert out.count() == 0
    assert warehouse.orders_run(spark, nothing, nothing, f"{scratch_dir}/shop", "orders_of_test", "items_of_test").count() == 0


def test_user_velocity(spark):
    tx = spark.createDataFrame([
        ("a", "u", 1.00, "USD", D(2024, 1, 1), 1), ("b", "u", 2.00, "USD", D(2024, 1, 7), 0),
        ("b", "u", 2.00, "USD", D(2024, 1, 7), 0), ("c", "u", None, "USD", D(2024, 1, 31), 1),
        ("d", None, 9.00, "USD", D(2024, 1, 1), 0), ("e", "u", 9.00, "USD", None, 0),
    ], "transaction_id string, user_id string, amount double, currency string, transaction_date date, is_fraud int")
    assert_same_rows(transactions.payment_user_velocity(tx).collect(), [
        ("u", D(2024, 1, 1), 1, 1.0, 1, 1.0, 1, 1.0, 0), ("u", D(2024, 1, 7), 2, 4.0, 3, 5.0, 3, 5.0, 1),
        ("u", D(2024, 1, 31), 1, None, 1, None, 3, 4.0, 1)])


def test_event_transitions(spark):
    rows = [("1", "t", T(2024, 1, 1, 23, 59, 59), "login", "x"), ("1", "t", T(2024, 1, 1, 23, 59, 59), "login", "x"),
            ("1", "t", T(2024, 1, 1, 23, 59, 59), "login", "y"), ("2", "t", T(2024, 1, 3), None, None),
            ("3", "t", T(2024, 1, 3, 0, 0, 0, 500_000), "login", ""), ("4", "s", T(2024, 1, 1), "login", ""),
            ("5", None, T(2024, 1, 1), "login", ""), ("6", "t", None, "login", "")]
    frame = spark.createDataFrame(rows, "log_id string, transaction_id string, event_time timestamp, category string, message string")
    assert_same_rows(logs.log_event_transitions(frame).collect(), [
        ("login", "login", 1, 1, 0.0), ("login", None, 1, 1, 86401.0), (None, "login", 1, 1, 0.5)])


def test_products_and_cohorts(spark):
    sold = spark.createDataFrame([
        ("o1", "u", D(2023, 12, 31), "paid", 1.00), ("o1", "u", D(2023, 12, 31), "pending", 1.00),
        ("o2", "u", D(2024, 2, 1), "paid", 2.00), ("o3", "v", D(2023, 12, 1), "paid", 4.00),
        ("o4", "w", D(2024, 2, 1), "PAID", 8.00),
    ], "order_id string, user_id string, order_date date, payment_status string, total_amount double")
    lines = spark.createDataFrame([
        ("o1", "b"), ("o1", "a"), ("o1", "a"), ("o2", "a"), ("o2", "b"), ("o2", "c"), ("o3", "c"), ("o4", "a"), ("o4", "c"),
    ], "order_id string, product_id string")
    assert_same_rows(orders.products_bought_together(sold, lines).collect(), [
        ("a", "b", 2, 2, 2, 1.5), ("a", "c", 1, 2, 2, 0.75), ("b", "c", 1, 2, 2, 0.75)])
    assert_same_rows(orders.buyer_retention_cohorts(sold).collect(), [
        (D(2023, 12, 1), 0, 2, 2, 1.0, 6.0), (D(2023, 12, 1), 2, 1, 2, 0.5, 2.0), (D(2024, 2, 1), 0, 1, 1, 1.0, 8.0)])
