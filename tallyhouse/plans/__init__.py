"""Scorecard transformations from raw feeds to the brand fact table, vendor scores, risk flags and summaries.

Most functions take grouping columns (`within` on `Portfolio`) that identify independent portfolios,
such as one per review month, which are computed together in a single query plan.
"""
