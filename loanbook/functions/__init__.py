"""Column expressions and band schemes shared by every analysis."""
