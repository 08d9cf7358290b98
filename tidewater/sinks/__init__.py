"""Sinks: files, message topics, document indexes, key-value hashes and JDBC tables."""
