"""A job-postings warehouse and its data marts, built and maintained with Spark."""

__version__ = "0.1.0"
