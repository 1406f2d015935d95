"""threadlens: a Spark-native job library that finds forum threads drawing positive attention.

It reads stored crawl pages and older comment files, assembles one text per post, ranks
keywords with the YAKE method, lemmatizes them, scores them against a sentiment lexicon and
writes dated reports. Every step is a DataFrame -> DataFrame function built from Spark's
built-in functions, keyed by the post (run_date, community, link).
"""

POST_KEY = ["run_date", "community", "link"]

__all__ = ["POST_KEY"]
