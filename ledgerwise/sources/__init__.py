"""Readers of stored tables and sheet exports, and writers of book-partitioned tables."""
