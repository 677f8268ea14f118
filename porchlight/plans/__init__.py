"""The marketplace analyses. Each job is a function of (spark, root) returning a DataFrame.

``root`` is the folder holding the marketplace tables as ``<name>.parquet``.
"""
