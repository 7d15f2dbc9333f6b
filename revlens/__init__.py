"""revlens: product-review analytics on Spark.

Land review files, profile and clean them into Parquet, derive text features,
train and evaluate a favourable-review classifier, and publish reports. Every
job is a Spark DataFrame plan; see ``revlens.plans`` for the runnable jobs.
"""

__all__ = ["session", "schema"]
