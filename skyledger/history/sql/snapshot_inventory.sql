WITH files AS (
    SELECT
        partition_date,
        snapshot_path,
        snapshot_path LIKE '%.parquet' AS committed,
        timezone('UTC', try_strptime(
            regexp_extract(snapshot_path, 'ingested_at=([^Z]*)Z', 1), '%Y-%m-%dT%H-%M-%S'
        )) AS named_at,
        regexp_extract_all(snapshot_path, '_run=([^.]*)\.', 1)[1] AS run_tag,
        count(*) AS row_count,
        count(DISTINCT city_id) AS city_count,
        list_sum({{null_counts}})::BIGINT AS null_values
    FROM landed_rows
    GROUP BY partition_date, snapshot_path
)
SELECT
    *,
    if(committed, row_number() OVER (alike ORDER BY snapshot_path), NULL)::INT AS version_no,
    committed AND snapshot_path = max(snapshot_path) OVER alike AS is_latest
FROM files
WINDOW alike AS (PARTITION BY partition_date, committed)
