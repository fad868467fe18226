"""Fetch, clean and analyse a film catalogue with Apache Spark.

Most functions take DataFrames and return DataFrames. Each job also has an entry point that takes
``(spark, data_dir)`` and reads its input tables from that directory; ``python -m reelwright list`` lists the jobs.
"""

__version__ = "0.1.0"
