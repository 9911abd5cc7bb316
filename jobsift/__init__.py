"""Spark jobs that turn scraped job postings into labelled tables, dashboard metrics and market reports."""

__version__ = "0.1.0"
