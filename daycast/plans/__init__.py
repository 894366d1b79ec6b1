"""End-to-end jobs: each reads tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; optional arguments carry the defaults of
the dashboard the jobs reproduce (90-day holdout, 30-day horizon, 0.99 cap).
"""
