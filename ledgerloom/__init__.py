"""ledgerloom: daily cash and collateral consolidation on Spark.

The package turns exported bank mail, statement files and market data into
two ledgers (cash and collateral) that are merged into a de-duplicated,
partitioned history.  Every job is a DataFrame transform that handles all
dates, funds, banks and files at once.

Sub-packages:

* ``sources``   -- readers and writers (mail pages, attachments, statement
  files, CSV bodies, workbook cells, ledger history, workbook export).
* ``functions`` -- column-level helpers (amount parsing, typed casts, dates,
  text lines, FX quotes).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (routing,
  statement discovery, bank layouts, collateral, history set operations,
  reports).
* ``plans``     -- end-to-end jobs (daily ledgers, statement status, mail
  ingest, legacy migration).
* ``streaming`` -- Structured Streaming versions of mail ingest and
  statement arrival.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
