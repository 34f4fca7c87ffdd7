"""Ready-made jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the raw input tables as ``<name>.parquet``. Parameters
such as ``as_of`` or the searched keywords have defaults and can be passed
by keyword.
"""
