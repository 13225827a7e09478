"""Plans of the lakeledger engine."""
