"""touchline: Spark-native analytics for football tweets and match results.

The package turns raw tweet capture lines into a curated tweet table, computes the
dashboard figures over it (headline figures, daily volume, languages, hashtags,
keywords, client apps, locations, most retweeted tweets, per-user summaries), and
enriches match results with their goals and both teams' world rankings.

Every operator is a ``DataFrame -> DataFrame`` function built from native Spark
expressions, so the work stays inside the JVM and is distributed across executors.
"""

__version__ = "0.1.0"
