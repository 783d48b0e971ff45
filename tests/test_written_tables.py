"""Every table that the posting jobs write, compared with SQL over their input and summary."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck
from tillspark.plans import batch

_STOCK = """
SELECT count(*) FROM products p FULL JOIN new_products n USING (id) LEFT JOIN ({moved}) m ON m.item_id = id
WHERE n.stock IS DISTINCT FROM CASE WHEN m.units IS NULL THEN p.stock ELSE coalesce(p.stock, 0) + m.units END
   OR n.name IS DISTINCT FROM p.name OR n.price IS DISTINCT FROM p.price
"""
_FIRST = "SELECT * FROM checkouts QUALIFY row_number() OVER (PARTITION BY checkout_key ORDER BY seq) = 1"


@pytest.fixture(params=["sf0.001", "odd"])
def run(request, spark, tmp_path):
    """Runs a job and opens its input and, as ``new_<table>``, what it wrote."""
    def start(job):
        root, out = data_dir(request.param), str(tmp_path / "out")
        job(spark, root, out)
        con = duck(root)
        for path in sorted((tmp_path / "out").iterdir()):
            if any(path.glob("*.parquet")):
                con.execute(f"CREATE VIEW new_{path.name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        return lambda sql: con.execute(sql).fetchone()
    return start


def test_posting_writes_tickets_lines_stock_entries_and_rejects(run):
    one = run(batch.post_checkout_queue)
    posted, = one("SELECT count(*) FROM new_summary")
    assert posted and one("SELECT count(*), count(DISTINCT id), count(DISTINCT checkout_key) FROM new_tickets") == (posted,) * 3
    assert one("SELECT count(*) FROM new_tickets JOIN tickets USING (id)") == (0,)
    assert one("""SELECT count(*) FROM new_summary s LEFT JOIN new_tickets t USING (checkout_key)
                  LEFT JOIN (SELECT sale_id, count(*) AS n, sum(quantity) AS units FROM new_ticket_lines GROUP BY 1) l ON l.sale_id = t.id
                  WHERE (s.total, s.status, s.customer_id, s.line_count, s.units)
                        IS DISTINCT FROM (t.total, t.status, t.customer_id, l.n, l.units)""") == (0,)
    assert one("""SELECT min(id) - (SELECT coalesce(max(id), 0) FROM ticket_lines), max(id) - min(id) + 1 = count(DISTINCT id)
                  FROM new_ticket_lines""") == (1, True)
    assert one("""SELECT count(*) FROM new_ticket_lines l LEFT JOIN (SELECT id, any_value(cost_price) AS cost FROM products GROUP BY id) p
                  ON p.id = l.item_id WHERE l.cost_price_at_sale <> CASE WHEN isnan(cost) THEN 0 ELSE coalesce(cost, 0) END""") == (0,)
    assert one(_STOCK.format(moved="SELECT item_id, -sum(quantity) AS units FROM new_ticket_lines GROUP BY 1")) == (0,)
    assert one("""SELECT count(*), count(DISTINCT e.id) FROM new_edit_logs e JOIN new_tickets t ON t.id = e.row_id
                  WHERE e.action = 'CREATE' AND e.table_name = 'sales'
                    AND e.id > (SELECT coalesce(max(id), 0) FROM edit_logs)""") == (posted, posted)
    assert one(f"""SELECT count(*), count(r.reason) FROM ({_FIRST}) f LEFT JOIN new_rejects r USING (seq)
                   WHERE f.seq NOT IN (SELECT seq FROM new_summary)""") == one("SELECT count(*), count(*) FROM new_rejects")


def test_stock_adjustments_write_products_entries_and_rejects(run):
    one = run(batch.apply_stock_adjustments)
    assert one(_STOCK.format(moved="SELECT item_id, sum(adjustment) AS units FROM stock_adjustments GROUP BY 1")) == (0,)
    assert one("SELECT count(*), count(DISTINCT id) FROM new_edit_logs WHERE action = 'ADJUST_STOCK'") == one(
        "SELECT count(*), count(*) FROM stock_adjustments WHERE item_id IN (SELECT id FROM products)")
    assert one("SELECT count(*), count(*) FILTER (reason = 'unknown_item') FROM new_rejects") == one(
        "SELECT count(*), count(*) FROM stock_adjustments WHERE coalesce(item_id NOT IN (SELECT id FROM products), true)")


def test_reversals_write_tickets_stock_entries_and_rejects(run):
    one = run(batch.reverse_logged_sales)
    accepted, units, lines = one("SELECT count(*), coalesce(sum(returned_units), 0), coalesce(sum(line_count), 0) FROM new_summary")
    assert one("""SELECT count(*) FROM tickets o FULL JOIN new_tickets n USING (id) LEFT JOIN new_summary s ON s.sale_id = id
                  WHERE n.status IS DISTINCT FROM coalesce(s.new_status, o.status) OR n.total IS DISTINCT FROM o.total""") == (0,)
    assert one("SELECT count(*), count(DISTINCT id), coalesce(sum(adjustment), 0) FROM new_stock_adjustments") == (lines, lines, units)
    assert one("SELECT count(*) FROM new_stock_adjustments JOIN stock_adjustments USING (id)") == (0,)
    assert one(_STOCK.format(moved="SELECT item_id, sum(adjustment) AS units FROM new_stock_adjustments GROUP BY 1")) == (0,)
    assert one("""SELECT count(*), count(DISTINCT e.id) FROM new_edit_logs e JOIN new_summary s ON s.sale_id = e.row_id
                  WHERE e.action = CASE s.new_status WHEN 'refunded' THEN 'REFUND' ELSE 'VOID' END""") == (accepted, accepted)
    assert one("SELECT count(*) + count(reason) FROM new_rejects") == one(
        f"SELECT 2 * (count(*) - {accepted}) FROM edit_logs WHERE table_name = 'sales' AND action IN ('REFUND', 'VOID')")


def test_status_events_write_tickets_and_rejects(run):
    one = run(batch.apply_order_status_events)
    assert one("SELECT count(*), count(DISTINCT id) FROM new_tickets") == one("SELECT count(*), count(DISTINCT id) FROM tickets")
    assert one("""SELECT count(*) FROM new_tickets n JOIN tickets o USING (id)
                  WHERE id NOT IN (SELECT id FROM new_changed) AND n.status IS DISTINCT FROM o.status""") == (0,)
    assert one("""SELECT (SELECT count(*) FROM new_edit_logs WHERE action = 'UPDATE_STATUS') + (SELECT count(*) FROM new_rejects)
                       - (SELECT count(*) FROM order_events)""") == (0,)


def test_one_trail_holds_the_entries_of_all_jobs(run, tmp_path):
    one = run(batch.audit_all_changes)
    fields = "table_name, row_id, action, details, username, timestamp"
    parts = " UNION ALL ".join(f"SELECT {fields} FROM read_parquet('{tmp_path}/out/{job.__name__}/edit_logs/*.parquet')"
                               for job in batch.AUDITED_JOBS)
    count, = one(f"SELECT count(*) FROM ({parts})")
    first, = one("SELECT coalesce(max(id), 0) + 1 FROM edit_logs")
    assert count and one("SELECT count(*), count(DISTINCT id), min(id), max(id) FROM new_edit_logs") == (count, count, first, first + count - 1)
    assert one(f"SELECT count(*) FROM (({parts}) EXCEPT ALL (SELECT {fields} FROM new_edit_logs))") == (0,)
    assert one("SELECT count(*) FROM new_edit_logs a JOIN new_edit_logs b ON b.id = a.id + 1 WHERE a.timestamp > b.timestamp") == (0,)
