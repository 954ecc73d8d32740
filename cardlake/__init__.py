"""cardlake: card-payment analytics on Spark.

The package turns raw card-payment feeds (transactions, companies, users,
cards, products and card updates) into bronze, silver and gold tables and
answers sales, customer and product questions over them.  Every job is a
DataFrame plan that Catalyst optimises; nothing row-wise runs in Python
except the small stateful streaming helpers.

Layout:
  sources/    reading the raw feeds (Parquet or CSV) and exporting CSV
  functions/  column expressions: parsing, money rounding, tax, tokens
  operators/  reusable table operators: integrity checks, upserts,
              skew-safe windows, connected components
  plans/      the silver, gold, report and maintenance plans
  streaming/  Structured Streaming versions of ingest and aggregates
  jobs/       one function per named job taking (spark, source_dir)
"""

__version__ = "0.1.0"
