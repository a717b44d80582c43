"""balancebook: a Spark-native engine for double-entry bank ledger data.

It types and validates the six ledger feeds (postings, account versions,
balance snapshots, exchange rates, currencies and ledger accounts), builds the
daily turnover and balance marts, rolls them up into the monthly trial balance
(Form 101), and writes, exports and re-imports the results with repeatable
writes and an append-only run log.  Every job is a DataFrame plan, so a whole
date range runs as one distributed job.
"""

from balancebook.session import get_spark, work_dir

__all__ = ["get_spark", "work_dir"]
