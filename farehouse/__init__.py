"""Weekend airfare collection, deal scoring and analytics on Apache Spark."""

from farehouse.session import configure, get_session

__all__ = ["configure", "get_session"]
