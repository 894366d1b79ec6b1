"""daycast: daily sales series analysis and forecasting on Spark.

Turns transaction tables (order lines, till reports, a live order feed) into
gap-free, outlier-capped daily series for one series or many thousands at once,
profiles them, tests them, builds model features, backtests seasonal ARIMA and
gradient-boosted trees, and produces recursive multi-day forecasts and reports.

Every operator is a function from DataFrame to DataFrame.  Series carry their
key columns in front: ``(k1, ..., kn, ds DATE, y DOUBLE)``; an empty key tuple
means a single series.
"""

__version__ = "0.1.0"
