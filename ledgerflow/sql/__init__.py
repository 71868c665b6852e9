"""DuckDB statements that state what the rebuild and report queries return.

The statements read the landed tables as views named ``wallet_customers``,
``wallet_accounts``, ``fx_rate_feed`` and ``wallet_transactions`` and are
used by the tests to check the Spark jobs row for row.  They are written
for clarity, not speed: the multi-channel band, for example, is the plain
self-join.
"""

from ledgerflow.sql.history import HISTORY_SQL
from ledgerflow.sql.rebuild import REBUILD_SQL
from ledgerflow.sql.reports import REPORT_SQL

__all__ = ["HISTORY_SQL", "REBUILD_SQL", "REPORT_SQL"]
