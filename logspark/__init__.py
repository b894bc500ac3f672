"""logspark: log analytics on Spark DataFrames, Spark SQL and Structured Streaming.

Packages:
  functions  Column -> Column building blocks (tokenizers, search predicates, masks, JSON checks)
  sources    readers and parsers that turn raw tables and lines into typed DataFrames
  operators  reusable DataFrame -> DataFrame steps (top-k, dense series, counters, range joins)
  plans      the batch jobs: each takes (spark, root, **params) and returns a DataFrame
  streaming  Structured Streaming jobs sharing the parse and aggregate code of the batch jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
