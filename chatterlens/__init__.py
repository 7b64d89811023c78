"""chatterlens: keyword-tracked social-media post analytics on Spark.

The package validates and reduces raw JSON posts, filters them by tracked
keywords, archives them, counts hashtags and sentiment classes per minute,
keeps keyed result tables with retention, and builds report tables
(trending tags, word-cloud weights, sentiment timelines, hourly volume).

Every operator is a DataFrame -> DataFrame or Column -> Column function and
serves batch and Structured Streaming inputs alike.
"""

__version__ = "0.1.0"
