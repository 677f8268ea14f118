"""porchlight: delivery and satisfaction analytics for marketplace exports on Spark.

The library loads raw marketplace exports (orders with delivery milestones,
order lines, reviews, payments, buyers, sellers, products and map points),
audits them, and measures how delivery performance relates to review scores.
Every operator takes and returns lazy Spark DataFrames, so the same analysis
runs on a laptop session or a cluster.

Layout:
    functions/  column expressions: strict time parsing, rounding, buckets, statistics
    operators/  DataFrame operators: snapshots, audits, scorecards, percentiles, windows
    sources/    loading parquet tables and CSV export folders, safe table writes
    plans/      the marketplace analyses, one function per job taking (spark, root)
    streaming/  Structured Streaming jobs over order and review exports
"""

__version__ = "0.1.0"
