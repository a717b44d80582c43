"""Reading feeds: the delivered Parquet tables, feed CSV files and mixed encodings."""

from balancebook.sources.tables import read_feed, read_feeds

__all__ = ["read_feed", "read_feeds"]
