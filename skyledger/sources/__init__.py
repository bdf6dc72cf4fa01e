"""Storage access for the input tables, the landing zone and the warehouse's Parquet tables."""
