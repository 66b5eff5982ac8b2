"""ledgerloom: batch table processing and card-ledger reconciliation on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   read tables with declared schemas and conform feed columns;
* ``operators`` filters, column layouts, unions, prefixed joins, match rules,
  the rule cascade and row-count audits;
* ``sinks``     replace / staged replace / append / traced append / routing
  into path-based tables with an append-only commit log;
* ``plans``     the daily close, the multi-date close with a resumable store,
  and the reports built on its results;
* ``streaming`` Structured Streaming ingestion and continuous closing.
"""

__version__ = "0.1.0"
