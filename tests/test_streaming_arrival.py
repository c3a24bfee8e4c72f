"""Streams where lines arrive before their orders, across a stop and a restart."""

import os
import tempfile

import pyarrow.parquet as pq

from selleratlas.streaming import jobs as sj


def test_integrity_counts_with_lines_first(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    lines = pq.read_table(os.path.join(src, "order_lines.parquet"))
    orders = pq.read_table(os.path.join(src, "shop_orders.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    store = os.path.join(root, "tables")
    half = lines.num_rows // 2
    pq.write_table(lines.slice(0, half), os.path.join(folder, "order_lines-1.parquet"))

    def run_once():
        q = sj.integrity_query(sj.read_stream(spark, folder, "shop_orders"), sj.read_stream(spark, folder, "order_lines"), store,
                               os.path.join(root, "checkpoints"))
        q.processAllAvailable()
        q.stop()

    run_once()
    first = sj.integrity_result(spark, store).first()
    assert first["n_orders"] == 0 and first["orphan_items"] == half
    # The orders and the rest of the lines land later; the query restarts from its checkpoint.
    pq.write_table(orders, os.path.join(folder, "shop_orders-1.parquet"))
    pq.write_table(lines.slice(half), os.path.join(folder, "order_lines-2.parquet"))
    run_once()
    run_once()
    got = sj.integrity_result(spark, store).first()
    ids = set(orders.column("order_id").to_pylist())
    line_ids = lines.column("order_id").to_pylist()
    assert got["n_orders"] == orders.num_rows and got["n_order_items"] == lines.num_rows
    assert got["orphan_items"] == sum(1 for o in line_ids if o not in ids)
    assert got["orders_without_items"] == len(ids - set(line_ids))


def test_seller_revenue_restart_does_not_double_count(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    lines = pq.read_table(os.path.join(src, "order_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    store = os.path.join(root, "tables")
    third = lines.num_rows // 3
    for i in range(3):
        pq.write_table(lines.slice(i * third, third if i < 2 else None), os.path.join(folder, f"order_lines-{i}.parquet"))
        for q in sj.seller_revenue_queries(sj.read_stream(spark, folder, "order_lines", files_per_trigger=1), store, os.path.join(root, "ck")):
            q.processAllAvailable()
            q.stop()
    got = sj.seller_revenue_result(spark, store)
    assert got.agg({"n_lines": "sum"}).first()[0] == lines.num_rows
    assert got.agg({"frequency": "sum"}).first()[0] == len({(s, o) for s, o in zip(lines.column("seller_id").to_pylist(), lines.column("order_id").to_pylist())})
