"""shelfwise: retail store analytics on Spark.

Raw point-of-sale and back-office extracts go through idempotent landing,
cleansing and quality gates into marts (daily sales, stock, ABC/XYZ classes,
cohorts, dormant products, demand features, forecasts), and the analytic
queries of the store are plain functions from a :class:`~shelfwise.plans.lake.Lake`
to a Spark ``DataFrame``.
"""

__version__ = "0.1.0"
