"""Readers of the raw tables and writers of stored tables and reports."""
