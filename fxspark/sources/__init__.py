"""Readers and writers: stored tables, landed polls, and JDBC copies."""
