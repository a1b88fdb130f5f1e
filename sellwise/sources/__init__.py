"""Readers and writers: the project's tables, CSV and log files, and JDBC
databases. Only this package and ``plans.transfer`` touch storage."""
