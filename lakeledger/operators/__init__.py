"""Operators of the lakeledger engine."""
