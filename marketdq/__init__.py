"""marketdq: data-quality checks and monitoring for market records on Spark.

The library lands tick messages and daily price bars, enforces a fixed
schema, validates rows against business rules, quarantines failures, keeps
the latest version of each record, flags outliers and reports on quality.
Every operator is a function from DataFrame to DataFrame built from Spark
built-ins, so Catalyst plans the whole chain and partial aggregation,
pruning and pushdown apply throughout.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
