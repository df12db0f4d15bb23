"""Incremental and streaming loads of repayment delivery files."""
