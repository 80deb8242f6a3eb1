"""Spark jobs that turn government-travel feed deliveries into an analysis-ready fact table.

The package is organised by role:

- ``functions``: column expressions (title case, money, dates, times, codes).
- ``sources``: readers for staged feed tables, delivery listings, archives and CSV members.
- ``operators``: reusable DataFrame operators (ordered fill, first/latest row per key,
  distinct rows, size-checked joins, connected components, running chains).
- ``plans``: the fact transform and the reports built on it.
- ``sinks``: CSV export, partitioned publishing, typed loads and table versions.
- ``streaming``: Structured Streaming jobs over feed files as they arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
