"""Readers and writers for CSV files, JDBC databases, feed archives and stored tables."""
