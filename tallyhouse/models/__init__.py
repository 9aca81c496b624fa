"""Models trained on the feeds.

Each is fitted from counts and exact sums aggregated in Spark, so training is distributed and the same
input produces the same model regardless of partitioning.
"""
