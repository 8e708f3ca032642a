"""Running the store's systems: what users did about alerts, assistant costs, job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.functions import clean_code, clean_text
from shelfwise.plans.actions import first_writes


def alert_follow_up(lake, days: int = 30) -> DataFrame:
    """Open stock-out alerts with the latest thing a user did about them in
    the last ``days`` days, and the revenue at risk per day."""
    alerts = lake.stockout_rule_alerts.select("product_id", "urgency", "daily_demand")
    day = F.to_date("created_at")
    done = (first_writes(lake).where(F.col("action_type").isin("alert_ack", "dismiss"))
            .where((day >= F.date_sub(lake.as_of_col, days)) & (day <= lake.as_of_col))
            .groupBy(clean_code("product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.max_by(F.struct("action_type", "user_id", "created_at"), F.struct("created_at", "action_id")).alias("last")))
    prices = lake.dim_product.select("product_id", "price_inc_tax")
    follow_up = F.when(F.col("last").isNull(), "pending").when(F.col("last.action_type") == "dismiss", "dismissed").otherwise("taken")
    return alerts.join(done, "product_id", "left").join(prices, "product_id", "left").select(
        "product_id", "urgency", F.coalesce("actions", F.lit(0)).alias("actions"), F.col("last.action_type").alias("last_action"),
        F.col("last.user_id").alias("last_user"), F.col("last.created_at").alias("last_action_at"), follow_up.alias("follow_up"),
        F.round(F.col("daily_demand") * F.coalesce("price_inc_tax", F.lit(0.0)), 2).alias("value_at_risk"))


def usage_cost_rollup(lake) -> DataFrame:
    """Calls, tokens, cost and success rate of the language assistant per month
    and model; a null model is the month's total over all models."""
    model = F.coalesce(F.nullif(F.lower(clean_text("model")), F.lit("")), F.lit("unknown"))
    calls = lake.raw("assistant_usage").select("*", F.trunc("called_at", "month").alias("month"), model.alias("name"))
    calls = calls.withColumn("name", F.explode(F.array("name", F.lit(None).cast("string"))))
    good = F.count(F.when(F.col("success"), 1))
    return calls.groupBy("month", F.col("name").alias("model")).agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum("tokens_input"), F.lit(0)).alias("tokens_input"),
        F.coalesce(F.sum("tokens_output"), F.lit(0)).alias("tokens_output"), F.coalesce(F.sum("cost_usd"), F.lit(0)).alias("cost_usd"),
        F.round(good * 100 / F.count(F.lit(1)), 2).cast("double").alias("success_pct"))


def run_ledger_summary(lake, days: int = 30) -> DataFrame:
    """Every job run with its steps in order, duration and rows, beside the
    success rate and mean duration of its pipeline over the last ``days`` days.

    A duration that was not recorded comes from the run's times, and missing
    rows from its steps or, for rebuilds, from the tables they counted.
    """
    runs, steps = lake.raw("pipeline_runs"), lake.raw("pipeline_steps")
    took = F.coalesce("duration_seconds", F.unix_timestamp("finished_at") - F.unix_timestamp("started_at"))
    per_run = steps.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("step_order", "step_id", "step_name", "status", took.alias("seconds"), "rows_processed"))).alias("steps"),
        F.sum("rows_processed").alias("step_rows"))
    counted = lake.raw("pipeline_table_stats").where("row_count >= 0").groupBy("run_id").agg(F.sum("row_count").alias("table_rows"))
    runs = runs.withColumn("seconds", took)
    recent = runs.where((F.to_date("started_at") > F.date_sub(lake.as_of_col, days)) & (F.to_date("started_at") <= lake.as_of_col))
    ended = F.col("status").isin("success", "failed")
    rates = recent.groupBy("tenant", "pipeline_name").agg(
        F.round(F.count(F.when(F.col("status") == "success", 1)) * 100 / F.nullif(F.count(F.when(ended, 1)), F.lit(0)), 2).cast("double").alias("success_pct"),
        F.round(F.avg(F.when(F.col("status") == "success", F.col("seconds"))), 1).alias("mean_seconds"))
    return (runs.join(per_run, "run_id", "left").join(counted, "run_id", "left").join(rates, ["tenant", "pipeline_name"], "left")
            .select("run_id", "tenant", "pipeline_name", "started_at", "status", "triggered_by", "seconds",
                    F.coalesce("rows_processed", "table_rows", "step_rows").alias("rows"), "steps", "success_pct", "mean_seconds"))
