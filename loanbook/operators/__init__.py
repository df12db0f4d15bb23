"""Lazy DataFrame operators: cleaning, pairing and every analysis."""
