"""flowlens: origin-destination flow analytics on Spark.

Cleans messy site, section and migration-stock tables, nets flows against a focal
territory, and builds territory, regional and social-network reports and
chart-ready distribution tables, all as DataFrame operations that Spark plans,
partitions and shuffles.
"""

__version__ = "0.1.0"
