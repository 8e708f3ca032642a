"""The table graph of one store: raw extracts, cleansed tables and marts.

A :class:`Lake` is cheap: it holds lazy ``DataFrame`` definitions only and
builds each derived table once per instance, so every query composed from it
shares the same sub-plans (Spark then reuses their exchanges).
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.defaults import DEFAULT_AS_OF
from shelfwise.functions import dsum
from shelfwise.session import stored
from shelfwise.sources.raw import read_raw


# Derived tables that are written as soon as something needs them.
WRITTEN_ONCE = ("sales_days", "header_days", "product_engine")


class Lake:
    """Tables of one store as of one business date.

    ``base`` is the folder holding one parquet dataset per raw table.
    ``tables`` may override any table (raw or derived) by name, e.g. to run
    the marts over already-written cleansed tables.
    """

    def __init__(self, spark: SparkSession, base: str, as_of: date | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.as_of = as_of or DEFAULT_AS_OF
        self._given = dict(tables or {})
        self._raw: dict[str, DataFrame] = {}

    # -- raw ---------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.base, name)
        return self._raw[name]

    @property
    def given_tables(self) -> dict[str, DataFrame]:
        """Tables this Lake was given instead of reading or building them."""
        return dict(self._given)

    def having(self, name: str, table: DataFrame) -> Lake:
        """A Lake that reads this table where it was written, so that whatever
        is built on it does not build it again."""
        sums = {k: v for k, v in vars(self).items() if k in WRITTEN_ONCE}
        return Lake(self.spark, self.base, self.as_of, tables={**self._given, **sums, name: table})

    def store(self, *names: str) -> None:
        """Write the named tables once, for jobs that read them several times;
        from then on this Lake reads and builds on what was written."""
        for name in names:
            if name not in self._given:
                self._given[name] = stored(getattr(self, name), name.replace("_", "-"))
                for built in [k for k in vars(self) if isinstance(getattr(type(self), k, None), cached_property)]:
                    if built not in WRITTEN_ONCE:
                        delattr(self, built)

    @property
    def as_of_col(self) -> Column:
        return F.lit(self.as_of)

    def _pick(self, name: str, build):
        return self._given[name] if name in self._given else build()

    # -- cleansed ----------------------------------------------------------
    @cached_property
    def clean_sales_headers(self) -> DataFrame:
        from shelfwise.plans import silver
        return self._pick("clean_sales_headers",
                          lambda: silver.clean_sales_headers(self.raw("invoice_headers"), self.as_of))

    @cached_property
    def clean_sales_lines(self) -> DataFrame:
        from shelfwise.plans import silver
        return self._pick("clean_sales_lines",
                          lambda: silver.clean_sales_lines(self.raw("invoice_lines"), self.clean_sales_headers))

    @cached_property
    def clean_purchase_docs(self) -> DataFrame:
        from shelfwise.plans import silver
        return self._pick("clean_purchase_docs",
                          lambda: silver.clean_purchase_docs(self.raw("purchase_docs"), self.as_of))

    @cached_property
    def clean_purchase_lines(self) -> DataFrame:
        from shelfwise.plans import silver
        return self._pick("clean_purchase_lines",
                          lambda: silver.clean_purchase_lines(self.raw("purchase_lines"), self.clean_purchase_docs))

    @cached_property
    def clean_stock_moves(self) -> DataFrame:
        from shelfwise.plans import silver
        return self._pick("clean_stock_moves",
                          lambda: silver.clean_stock_moves(self.raw("stock_moves"), self.as_of))

    @cached_property
    def dim_product(self) -> DataFrame:
        from shelfwise.plans import silver
        return self._pick("dim_product",
                          lambda: silver.dim_product(self.raw("products"), self.as_of, self._given.get("prev_dim_product")))

    @cached_property
    def dim_party(self) -> DataFrame:
        from shelfwise.plans import silver
        return self._pick("dim_party", lambda: silver.dim_party(self.raw("parties"), self.as_of))

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        from shelfwise.plans import silver
        return self._pick("dim_warehouse", lambda: silver.dim_warehouse(self.raw("warehouses")))

    # -- common filtered views -------------------------------------------
    @cached_property
    def valid_headers(self) -> DataFrame:
        """Valid (status 'B') sales documents."""
        return self.clean_sales_headers.filter(F.col("status") == "B")

    @cached_property
    def valid_lines(self) -> DataFrame:
        """Lines of valid sales documents (dated <= as_of by construction)."""
        return self.clean_sales_lines.filter(F.col("status") == "B")

    @cached_property
    def valid_purchase_lines(self) -> DataFrame:
        return self.clean_purchase_lines.filter(F.col("status") == "B")

    @cached_property
    def valid_purchase_docs(self) -> DataFrame:
        return self.clean_purchase_docs.filter(F.col("status") == "B")

    # -- marts -------------------------------------------------------------
    def _mart(self, name: str):
        from shelfwise.plans import marts
        return self._pick(name, lambda: getattr(marts, name)(self))

    @cached_property
    def daily_sales_sku(self) -> DataFrame:
        return self._mart("daily_sales_sku")

    @cached_property
    def current_stock_latest(self) -> DataFrame:
        return self._mart("current_stock_latest")

    @cached_property
    def current_stock_flow(self) -> DataFrame:
        return self._mart("current_stock_flow")

    @cached_property
    def abc_monthly(self) -> DataFrame:
        return self._mart("abc_monthly")

    @cached_property
    def latest_abc(self) -> DataFrame:
        """(product_id, abc) of the latest month of abc_monthly <= as_of."""
        return self._mart("latest_abc")

    @cached_property
    def customer_cohorts(self) -> DataFrame:
        return self._mart("customer_cohorts")

    @cached_property
    def dormant_products(self) -> DataFrame:
        return self._mart("dormant_products")

    @cached_property
    def coverage_days(self) -> DataFrame:
        return self._mart("coverage_days")

    @cached_property
    def abc_xyz(self) -> DataFrame:
        return self._mart("abc_xyz")

    @cached_property
    def demand_features(self) -> DataFrame:
        return self._mart("demand_features")

    @cached_property
    def seasonal_baseline_forecast(self) -> DataFrame:
        return self._mart("seasonal_baseline_forecast")

    @cached_property
    def category_forecast(self) -> DataFrame:
        return self._mart("category_forecast")

    @cached_property
    def stockout_rule_alerts(self) -> DataFrame:
        return self._mart("stockout_rule_alerts")

    @cached_property
    def last_purchase_cost(self) -> DataFrame:
        return self._mart("last_purchase_cost")

    @cached_property
    def effective_line_cost(self) -> DataFrame:
        return self._mart("effective_line_cost")

    @cached_property
    def sales_days(self) -> DataFrame:
        """Exact sums of the valid lines per product, warehouse and date,
        written once: whatever needs sales by product or day reads these
        instead of cleansing all lines again."""
        from shelfwise.plans import marts
        return self._pick("sales_days", lambda: stored(marts.sales_days(self), "sales-days"))

    @cached_property
    def header_days(self) -> DataFrame:
        """Sum and number of the valid documents per date, written once."""
        days = self.valid_headers.groupBy("business_date").agg(dsum("doc_total").alias("revenue"), F.count(F.lit(1)).alias("docs"))
        return self._pick("header_days", lambda: stored(days, "header-days"))

    @cached_property
    def last_sale_date(self) -> DataFrame:
        """(product_id, last_sale) over valid lines."""
        return self.sales_days.groupBy("product_id").agg(F.max("business_date").alias("last_sale"))

    @cached_property
    def product_engine(self) -> DataFrame:
        """Product metrics with state and action, materialised once."""
        from shelfwise.plans import products
        return self._pick("product_engine", lambda: products.product_engine(self))
