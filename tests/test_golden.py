"""Golden cases and laws of the business rules, on rows the tests build."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from rawrows import header, line, raw_table
from shelfwise.plans import finance, ledger, marts, products, quality
from shelfwise.plans.lake import Lake
from shelfwise.sources import landing

AS_OF = date(2026, 6, 30)


def _lake(spark, small_dir, **raw):
    tables = {name: raw_table(spark, name, rows) for name, rows in raw.items()}
    return Lake(spark, small_dir, AS_OF, tables=tables)


def _catalogue(pid="P1", name="ACEITE TEST"):
    return {"product_id": pid, "product_name": name, "price_inc_tax": 1000.0, "price_ex_tax": 900.0,
            "category_id": "G01", "active": "S"}


def test_state_machine_golden_case(spark, small_dir):
    """One purchase of 10 and nine sales of 1 inside the window: stock 1,
    'quiebre' and 'reabastecer'; a tenth sale makes it 'agotado'."""
    def run(n_sales):
        heads = [header(f"S{i}", f"2026-06-{i + 1:02d} 10:00:00", 1000) for i in range(n_sales)]
        lines = [line(f"S{i}", "P1", 1, 1, 1000, unit_cost=500.0) for i in range(n_sales)]
        lake = _lake(spark, small_dir, products=[_catalogue()], invoice_headers=heads, invoice_lines=lines,
                     purchase_docs=[{"doc_id": "C1", "doc_class": "FC", "doc_ts": datetime(2026, 5, 1, 9),
                                     "doc_total": 5000.0, "status": "B", "ingest_date": date(2026, 5, 1)}],
                     purchase_lines=[{"doc_id": "C1", "doc_class": "FC", "product_id": "P1", "item": 1, "qty": 10.0,
                                      "unit_cost": 500.0, "line_total": 5000.0, "ingest_date": date(2026, 5, 1)}],
                     warehouses=[{"warehouse_id": "01", "warehouse_name": "Principal", "is_default": True,
                                  "updated_at": datetime(2026, 1, 1)}])
        return products.product_state_action(lake).first()
    nine = run(9)
    assert (nine.state, nine.action) == ("quiebre", "reabastecer")
    assert run(10).state == "agotado"


def test_expense_proration_golden(spark, small_dir):
    # Made-up expense rows for the test.
    rows = [{"expense_id": 1, "tenant": "t1", "month": "2026-06", "category": "rent", "amount": 300000.0,
             "created_at": datetime(2026, 6, 1)},
            {"expense_id": 2, "tenant": "t2", "month": "2026-06", "category": "rent", "amount": 999.0,
             "created_at": datetime(2026, 6, 1)}]
    lake = _lake(spark, small_dir, expenses=rows)
    got = finance.expense_proration(lake, "t1", date(2026, 6, 10), date(2026, 7, 5)).collect()
    assert len(got) == 21 and all(abs(r.daily_expense - 10000.0) < 1e-9 for r in got)


def test_copy_expenses_skips_present_rows(spark, small_dir):
    rows = [{"expense_id": i, "tenant": "t", "month": m, "category": c, "amount": a, "description": d,
             "created_at": datetime(2026, 5, 1)}
            for i, (m, c, a, d) in enumerate([("2026-05", "rent", 100.0, " office "), ("2026-05", "rent", 100.0, "office"),
                                             ("2026-05", "power", 50.0, None), ("2026-06", "power", 50.0, None),
                                             ("2026-05", "net", 20.0, "fiber")], start=1)]
    lake = _lake(spark, small_dir, expenses=rows)
    got = {(r.source_expense_id, r.category, r.description) for r in
           finance.copy_expenses(lake, "t", "2026-05", "2026-06").collect()}
    assert got == {(1, "rent", "office"), (5, "net", "fiber")}


def test_demand_feature_law(spark, small_dir):
    """Demands 1..30 on consecutive days: lag_7 = 1 and mean_7 = 4 on day 8."""
    days = [date(2026, 5, 1 + i) for i in range(30)]
    daily = spark.createDataFrame([(d, "P1", None, "x", "y", float(i + 1), 0.0, 1) for i, d in enumerate(days)],
                                  "business_date date, product_id string, warehouse_id string, product_name string, "
                                  "warehouse_name string, qty double, revenue double, docs bigint")
    lake = Lake(spark, small_dir, AS_OF, tables={
        "daily_sales_sku": daily,
        "current_stock_flow": spark.createDataFrame([("P1", "01", 0.0, 0.0, 3.0)],
                                                    "product_id string, warehouse_id string, purchased double, sold double, stock double"),
        "abc_monthly": spark.createDataFrame([], "month date, product_id string, revenue double, rank_rev int, cum_pct double, abc string"),
        "clean_sales_lines": spark.createDataFrame([], raw_lines_schema())})
    f = {r.business_date: r for r in marts.demand_features(lake).collect()}
    assert f[days[7]].lag_7 == 1.0 and f[days[7]].mean_7 == 4.0 and f[days[0]].mean_7 == 0.0


def raw_lines_schema():
    return ("doc_id string, doc_class string, product_id string, item int, business_date date, status string, "
            "qty double, unit_price double, discount_amt double, line_total double, unit_cost double, warehouse_id string")


def test_lot_ledger_semantics(spark, small_dir, tmp_path):
    # Made-up ledger requests covering replay, key conflict, zero delta,
    # negative balance and correction.
    t0 = datetime(2026, 1, 1)
    req = lambda rid, kind, q, key, fp, minute: {
        "request_id": rid, "tenant": "t", "lot_id": "L1", "movement_type": kind, "quantity_delta": Decimal(q),
        "idempotency_key": key, "request_fingerprint": fp, "created_at": t0.replace(minute=minute)}
    rows = [req(1, "receipt", "10.000", "k1", "f1", 1), req(2, "consume", "-4.000", "k2", "f2", 2),
            req(3, "consume", "-4.000", "k2", "f2", 3),    # replay: no effect
            req(4, "consume", "-1.000", "k2", "fX", 4),    # key conflict
            req(5, "adjustment", "0.000", "k5", "f5", 5),  # zero delta
            req(6, "consume", "-7.000", "k6", "f6", 6),    # would go negative
            req(7, "correction", "3.500", "k7", "f7", 7)]
    lots = [{"lot_id": "L1", "tenant": "t", "product_id": "P1", "lot_code": "X", "received_on": date(2026, 1, 1),
             "received_quantity": Decimal("10.000"), "created_at": t0}]
    lake = _lake(spark, small_dir, lot_requests=rows, lots=lots)
    r = ledger.lot_ledger_fold(lake).first()
    assert (r.remaining, r.applied, r.rejected, r.status) == (Decimal("3.500"), 3, 3, "active")
    unused = _lake(spark, small_dir, lot_requests=rows[3:4], lots=[{**lots[0], "lot_id": "L2"}])
    assert ledger.lot_ledger_fold(unused).first().remaining == Decimal("10.000")
    ledger.lot_ledger_fold(lake, str(tmp_path / "violations"))
    reasons = {v.request_id: v.reason for v in spark.read.parquet(str(tmp_path / "violations")).collect()}
    assert reasons == {4: "key_conflict", 5: "zero_delta", 6: "negative_balance"}
    # The whole log twice, also without the correction at its end, changes nothing.
    for log in (rows, rows[:6]):
        once, twice = (ledger.lot_ledger_fold(_lake(spark, small_dir, lot_requests=x, lots=lots)).first() for x in (log, log + log))
        assert once == twice and once.applied == len(log) - 4
    # Requests without a key each stand for themselves.
    unkeyed = [{**rows[1], "request_id": i, "idempotency_key": None} for i in (8, 9)]
    assert ledger.lot_ledger_fold(_lake(spark, small_dir, lot_requests=unkeyed * 2, lots=lots)).first().remaining == Decimal("2.000")


def test_lots_of_a_tenant_by_expiry(spark, small_dir):
    # Made-up lots of two tenants.
    lot = lambda i, tenant, day, received: {"lot_id": f"L{i}", "tenant": tenant, "product_id": " P1\n", "lot_code": "X", "received_on": date(2026, 1, 1),
                                            "expires_on": day, "received_quantity": Decimal(received), "created_at": datetime(2026, 1, 1)}
    lake = _lake(spark, small_dir, lot_requests=[], lots=[
        lot(1, "a", None, "1"), lot(2, "a", date(2026, 8, 1), "2"), lot(3, "a", date(2026, 7, 1), "0"), lot(4, "b", date(2026, 7, 1), "4")])
    listed = lambda **by: [(r.position, r.lot_id, r.product_id) for r in ledger.lot_list(lake, **by).orderBy("position").collect()]
    assert listed() == [(1, "L3", "P1"), (2, "L2", "P1"), (3, "L1", "P1")]
    assert listed(status="active", product_id="P1 ") == [(1, "L2", "P1"), (2, "L1", "P1")]
    assert listed(expires_before=date(2026, 7, 31)) == [(1, "L3", "P1")] and listed(tenant="b") == [(1, "L4", "P1")]


def test_json_export_round_trip(spark, small_dir, tmp_path):
    src = spark.read.parquet(f"{small_dir}/purchase_docs.parquet")
    landing.write_json_export(src, str(tmp_path / "export"))
    back = landing.load_json_export(spark, str(tmp_path / "export"), landing.PURCHASE_DOC_TYPES)
    blank = lambda c: F.when(F.btrim(F.col(c), F.lit(" \t\r\n")) == "", None).otherwise(F.col(c))
    want = src.select(*[blank(c).alias(c) if t == "string" else F.col(c) for c, t in src.dtypes])
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_chunk_audit_laws(spark, small_dir):
    lake = Lake(spark, small_dir, AS_OF)
    audit = quality.chunk_coverage_audit(lake, 7).collect()
    raw = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    keys = ["doc_id", "doc_class", "product_id", "item"]
    assert sum(r.row_count for r in audit) == raw.count()
    assert sum(r.key_count for r in audit) == raw.select(F.count_distinct(F.struct(*keys))).first()[0]


def test_schema_drift_verdicts(spark, small_dir):
    lake = Lake(spark, small_dir, AS_OF)
    a = spark.createDataFrame([("id", "string", False), ("amount", "double", True), ("old", "int", True)],
                              "column_name string, type string, nullable boolean")
    b = spark.createDataFrame([(" ID ", "string", False), ("amount", "decimal(18,2)", True), ("new", "int", True)],
                              "column_name string, type string, nullable boolean")
    got = {r.column_name: (r.change, r.verdict) for r in quality.schema_drift(lake, schema_a=a, schema_b=b).collect()}
    assert got == {"amount": ("changed", "BREAKING"), "old": ("removed", "BREAKING"), "new": ("added", "BREAKING")}
    assert quality.schema_drift(lake, schema_a=a, schema_b=a).count() == 0


def test_lots_equal_a_plain_fold(spark, small_dir):
    lake = Lake(spark, small_dir, AS_OF)
    lots = {r.lot_id: r.received_quantity or Decimal(0) for r in lake.raw("lots").collect()}
    balance, counts, first = dict(lots), {k: [0, 0] for k in lots}, {}
    for q in sorted(lake.raw("lot_requests").collect(), key=lambda q: (q.created_at, q.request_id)):
        key = q.tenant, q.idempotency_key
        seen = first.setdefault(key, q)
        if seen is not q and seen.request_fingerprint == q.request_fingerprint or q.lot_id not in lots:
            continue
        now = balance[q.lot_id]
        new = now if q.movement_type == "receipt" else q.quantity_delta if q.movement_type == "correction" else now + q.quantity_delta
        bad = seen is not q or q.quantity_delta == 0 or new < 0
        counts[q.lot_id][bad] += 1
        balance[q.lot_id] = now if bad else new
    got = {r.lot_id: (r.remaining, [r.applied, r.rejected]) for r in ledger.lot_ledger_fold(lake).collect()}
    assert got == {k: (balance[k], counts[k]) for k in lots}
    due = {r.lot_id: r.remaining for r in ledger.expiry_alerts(lake, 60).collect()}
    assert due == {r.lot_id: balance[r.lot_id] for r in lake.raw("lots").collect()
                   if r.expires_on and 0 <= (r.expires_on - AS_OF).days <= 60 and balance[r.lot_id] > 0}
