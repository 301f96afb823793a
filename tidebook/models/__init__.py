"""Models fitted on historical data, stored as small tables and applied as column expressions."""
