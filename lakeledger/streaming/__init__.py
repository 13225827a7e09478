"""Streaming of the lakeledger engine."""
