"""Jobs: mart builds, stored-table maintenance, the run log and the month-end run."""
