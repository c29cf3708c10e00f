"""clusterframe: clustering and latent-factor analytics on Spark DataFrames.

The library turns raw text lines, rating feeds and item catalogs into typed
DataFrames, fits k-means (Lloyd iterations or Spark ML's k-means||) and ALS,
and reports assignments, per-cluster statistics, representative members and
hold-out costs. Every job is a DataFrame plan; the only values that reach the
Spark driver are model parameters whose size is k x d.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
