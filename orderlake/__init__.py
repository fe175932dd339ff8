"""orderlake: order exports from mail and loose files, cleaned and reported on Spark.

The package is a set of DataFrame -> DataFrame and Column -> Column functions with
I/O at the edges:

- ``sources``: reading mailbox tables, arrival notifications, MIME trees and export files.
- ``functions``: Column expressions for dates, amounts, keys and messages.
- ``operators``: cleaning, deduplication, the live order view, alerts and reports.
- ``plans``: whole jobs (poll, parse, reconcile, publish, mail to revenue).
- ``streaming``: the same jobs as Structured Streaming queries.
"""

__all__ = ["schema", "storage"]
