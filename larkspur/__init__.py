"""larkspur: a sales data warehouse built on Spark DataFrames.

Raw CRM and ERP extracts land in a bronze layer, are cleansed into a silver
layer, modelled as a gold star schema (two dimensions and a sales fact) and
reported on.  Every step is a function over DataFrames made of built-in Spark
expressions, so Catalyst plans the whole chain and it scales with the cluster.

Layout:
  functions/  Column expressions (cleansing rules, labels, date parsing).
  operators/  DataFrame operators (surrogate keys, skew-aware joins,
              latest-row-per-key, windows, aggregates, quality checks).
  sources/    Reading source tables, parsing delivered CSV lines, and a
              versioned Parquet table store for safe refreshes.
  plans/      Silver, gold, reports, checks and the load pipelines.
  streaming/  Structured Streaming ingestion of delivered extract lines.
  jobs.py     One function per named job, taking (spark, source_dir).
"""
