"""Sources of the lakeledger engine."""
