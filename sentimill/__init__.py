"""sentimill: incremental text classification on tables and streams, on Spark.

Labelled messages arrive in batches; each batch is cleaned, tokenized and hashed into
sparse term counts, a persistent model (naive Bayes, logistic or hinge SGD,
passive-aggressive, mini-batch k-means) is updated, the batch's held-out rows are
scored, and per-batch metrics and model versions are kept. Every step is a DataFrame
job, so training, scoring and evaluation run on the executors.
"""

__all__ = ["session"]
