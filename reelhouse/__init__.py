"""reelhouse: a Spark-native movie catalog and content-based recommender.

The library turns raw title, credit and name dumps into a clean catalog,
builds a fixed-layout feature vector per movie (genre flags, scaled year,
mean-pooled person vectors and an encoded title), keeps the stored movie
table current through keyed upserts (batch and Structured Streaming), and
answers exact or approximate cosine top-k requests, title searches, lookups
and catalog statistics.  Every job is a DataFrame plan; Python runs inside
tasks only where a vectorised block product or a text encoder needs it.
"""

__version__ = "0.1.0"
