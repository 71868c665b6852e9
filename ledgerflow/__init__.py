"""ledgerflow: a PySpark engine for digital-wallet payments data.

It lands customer, account, exchange-rate and transaction feeds with load
lineage (bronze), keeps the current version of every record (silver),
converts amounts to US dollars in exact decimal arithmetic, quarantines
invalid transactions with a reason, and publishes a transaction fact table,
daily customer spend, monthly revenue and suspicious-activity signals
(gold), audited by data-quality checks.

Every operator is a plain function from DataFrames (or Columns) to a
DataFrame (or Column), so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
