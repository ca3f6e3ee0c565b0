"""synclens: sync-monitoring and repository-star analytics as composable Spark DataFrame jobs.

The library turns raw metadata of a data-integration platform (jobs, attempts, connections,
connectors, workspaces) into staged tables, an attempt fact table, a sync status table and
reliability marts, and turns landed star records and curated list pages into a de-duplicated
star history with monthly and cumulative growth reports.  Every operator is a function from
DataFrames to a DataFrame built from Spark's built-in expressions, so Catalyst plans,
prunes and distributes the work.
"""

__version__ = "0.1.0"
