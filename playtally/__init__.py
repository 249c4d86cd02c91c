"""Active user, new user and retention metrics for a game platform, computed with Spark."""

__version__ = "0.1.0"
