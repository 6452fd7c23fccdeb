"""Named queries. Each takes a SparkSession and a data directory, runs an operator or job with its default settings,
and returns the result.

The data directory contains `watchlist_files`, `sale_responses`, `sale_versions`, `listing_snapshots` and
`saved_models`, each as `<name>.parquet`. It is read-only: queries write to a new subdirectory of the shared checkpoint
directory instead.
"""
