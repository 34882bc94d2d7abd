"""shelfwatch: weekly comparisons of marketplace catalogue snapshots on Spark.

Raw weekly crawls of products, graded shops and the category tree are cleaned
into date-partitioned snapshot tables.  Two dates (a *period*) are compared:
products, stores and shops are labelled retained (``classical``), ``new`` or
gone (``offshelf``), cumulative counters become period deltas, and the reports
summarise listings, deals, merchandise value (GMV) and likes by status,
category, store and shop grade.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
relational operators, so Catalyst prunes columns, pushes date filters into the
scan and plans the shuffles.
"""

from shelfwatch.schemas import Period

__all__ = ["Period"]
