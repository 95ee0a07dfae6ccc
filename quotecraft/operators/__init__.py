"""Reusable DataFrame and Spark ML operators: cleaning, per-customer aggregation,
consecutive-row sequences, features, the risk imputer, option classifiers, the
linear cost model, relational helpers and metrics."""
