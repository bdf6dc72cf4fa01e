SELECT * EXCLUDE (snapshot_path)
FROM landed_rows
WHERE snapshot_path LIKE '%.parquet'
QUALIFY snapshot_path = max(snapshot_path) OVER (PARTITION BY partition_date)
