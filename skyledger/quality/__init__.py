"""Data quality checks for each layer, and profiles that show discrepancies between layers."""
