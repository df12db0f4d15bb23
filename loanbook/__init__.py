"""Spark-native analytics for a short-term loan book.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from Spark
built-ins.  ``loanbook.jobs`` wraps them as jobs that read the raw tables from a
folder, and ``loanbook.plans`` holds the multi-table runs (loader, SQL run,
whole portfolio run) that write their results.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
