"""Readers and writers: tables, document folders, feeds, payloads, JDBC."""
