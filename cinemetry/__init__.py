"""cinemetry: a Spark-native film-rating catalogue and prediction engine.

Raw inputs (user ratings, crawled title pages, like widgets, scraped film
records, flat metadata files) become clean keyed tables, labelled training
rows and predicted star classes. Every job is a chain of DataFrame
operations that Spark plans, partitions and shuffles.
"""

__version__ = "0.1.0"
