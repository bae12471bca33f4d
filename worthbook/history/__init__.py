"""Apply the asset register's change log to stored tables and derive historical reports from it."""
