"""podium: a results-feed warehouse on Apache Spark.

Delivered CSV files of athletes' results are loaded into an append-only raw
layer, cleaned into staging, and modelled as a star schema of seven dimensions
and three facts.  Analytical queries, data-quality checks and a run log sit on
top.  Every step is a DataFrame plan that Spark distributes.
"""
