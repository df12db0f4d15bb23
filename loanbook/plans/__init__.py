"""Report tables and the multi-table runs built from the analyses."""
