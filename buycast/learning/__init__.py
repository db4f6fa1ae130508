"""Distributed learners that train many models in shared passes over the data.

Hyperparameter tuning needs hundreds of fits, and at scale their cost is dominated by data scans.
Each learner is therefore written as a series of aggregation requests: gradients for linear
models, histograms for trees. A single Spark job computes the pending request of every
candidate and fold, and only the aggregates, never the rows, leave the executors.
"""
