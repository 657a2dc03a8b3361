"""churnlens: subscriber retention analytics on Spark.

Profiles, validates and cleans customer tables, engineers model features,
balances classes, trains and compares MLlib classifiers, scores customers
0-100 with a risk tier and a recommended action (in batch or on a stream),
and reports churn by segment, revenue at risk and retention-action success.
Everything is expressed with DataFrames, Spark ML and Structured Streaming.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
