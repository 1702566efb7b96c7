"""User-based collaborative filtering for rating prediction and movie recommendation on Spark."""

__version__ = "0.1.0"
