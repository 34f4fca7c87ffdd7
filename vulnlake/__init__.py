"""vulnlake: vulnerability-catalogue analytics on Spark.

Loads vulnerability feed items and the weakness / attack-pattern catalogues
into linked tables, keeps them current with batch and streaming merges,
searches and ranks them, and matches changes against user subscriptions.
Every operator is a plain function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
