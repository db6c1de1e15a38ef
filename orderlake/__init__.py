"""orderlake: a PySpark sales-analytics engine.

It admits a dirty raw order feed into a validated star schema on Parquet, runs revenue,
profit and margin reports, answers saved dashboard selections, and keeps headline figures
current from a stream of landing files.
"""
