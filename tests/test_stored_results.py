"""Jobs that store a result beside the rows they return: the stored tables are read back."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from shelfwise.plans import actions, forecast, history, periods
from shelfwise.plans.lake import Lake

AS_OF = date(2026, 6, 30)


def _forecasts(spark, weeks):
    """One forecast row for each week before as_of, with the given share of error."""
    rows = [("P", date.fromordinal(AS_OF.toordinal() - 7 * k), 100.0, 100.0 * (1 - error)) for k, error in enumerate(weeks)]
    return spark.createDataFrame(rows, "product_id string, business_date date, actual double, predicted double")


def test_drift_alerts_are_kept_as_first_seen(spark, small_dir, tmp_path):
    out = str(tmp_path / "alerts")
    run = lambda weeks: forecast.forecast_drift_monitor(Lake(spark, small_dir, AS_OF, tables={"seasonal_baseline_forecast": _forecasts(spark, weeks)}), out=out)
    kept = lambda: {r.week_start: (round(r.wape, 2) if r.wape is not None else None, r.level) for r in spark.read.parquet(out).collect()}
    first = run([0.4, 0.2, 0.2])
    assert kept() == {date(2026, 6, 29): (0.4, "HIGH"), date(2026, 6, 22): (0.2, "OK"), date(2026, 6, 15): (0.2, "UNKNOWN")} and first.count() == 3
    run([0.1, 0.1, 0.1, 0.1])  # restated figures: only the week that was missing is added
    assert kept()[date(2026, 6, 29)] == (0.4, "HIGH") and kept()[date(2026, 6, 8)] == (0.1, "UNKNOWN") and len(kept()) == 4


def test_silence_is_on_record(spark, small_dir, tmp_path):
    out = str(tmp_path / "alerts")
    lake = Lake(spark, small_dir, AS_OF, tables={"seasonal_baseline_forecast": _forecasts(spark, [])})
    assert [forecast.forecast_drift_monitor(lake, out=out).count() for _ in range(2)] == [0, 0]
    assert [(r.week_start, r.level) for r in spark.read.parquet(out).collect()] == [(date(2026, 6, 29), "UNKNOWN")]


def test_forecasts_of_the_chosen_model(spark, small_dir, tmp_path):
    day = [date(2026, 6, 1), date(2026, 6, 2), date(2026, 6, 3)]
    sales = spark.createDataFrame([("P", d, 10.0) for d in day[:2]], "product_id string, business_date date, qty double").withColumn("qty", F.col("qty").cast("decimal(28,4)"))
    made = spark.createDataFrame([("P", d, 1, m, p) for d in day for m, p in (("good", 9.0), ("bad", 30.0))] + [("P", day[0], 7, "only", -5.0), ("P", day[1], 7, "only", None)],
                                 "product_id string, business_date date, horizon int, model string, predicted double")
    out = str(tmp_path / "best")
    chosen = forecast.model_selection(Lake(spark, small_dir, AS_OF, tables={"sales_days": sales}), made, out)
    assert {tuple(r) for r in chosen.collect()} == {("P", 1, "good", 10.0, 2), ("P", 7, "only", 100.0, 2)}
    stored = {(r.horizon, r.business_date): (r.model, r.predicted) for r in spark.read.parquet(out).collect()}
    assert stored == {**{(1, d): ("good", 9.0) for d in day}, (7, day[0]): ("only", 0.0), (7, day[1]): ("only", 0.0)}


def test_action_log_has_a_partition_for_each_month(spark, small_dir, tmp_path):
    lake, out = Lake(spark, small_dir, AS_OF), str(tmp_path / "log")
    layout = {r.month: r.row_count for r in actions.action_log_monthly_layout(lake, out).collect()}
    assert {date.fromisoformat(p.name.removeprefix("month=")) for p in (tmp_path / "log").glob("month=*")} == set(layout)
    stored = spark.read.parquet(out)
    assert stored.count() == sum(layout.values()) and stored.drop("month").exceptAll(lake.raw("app_actions")).count() == 0


def test_months_of_stock_are_replaced(spark, small_dir, tmp_path):
    # Made-up movements; the second extract corrects the last one.
    move = lambda i, day, qty: (i, "P", "01", day, "AJUSTE DE INVENTARIO", qty)
    schema = "move_id long, product_id string, warehouse_id string, business_date date, doc_name string, qty double"
    out = str(tmp_path / "months")
    for last in (4.0, 7.0):
        moves = spark.createDataFrame([move(1, date(2026, 5, 30), 5.0), move(2, date(2026, 6, 29), last)], schema)
        history.stock_month_history(Lake(spark, small_dir, AS_OF, tables={"clean_stock_moves": moves}), out)
        got = {r.month: (r.opening, r.closing, r.days) for r in spark.read.parquet(out).collect()}
        assert got == {date(2026, 5, 1): (0.0, 5.0, 2), date(2026, 6, 1): (5.0, 5.0 + last, 30)}


def test_calendar_is_stored_as_dimension(spark, small_dir, tmp_path):
    heads = spark.createDataFrame([(date(2026, 6, 29), 5.0, "B", datetime(2026, 6, 29))], "business_date date, doc_total double, status string, doc_ts timestamp")
    got = periods.trading_calendar(Lake(spark, small_dir, AS_OF, tables={"clean_sales_headers": heads}), str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/dim_calendar")
    assert stored.count() == got.count() and stored.where("is_holiday and business_date = '2026-06-29'").count() == 1
