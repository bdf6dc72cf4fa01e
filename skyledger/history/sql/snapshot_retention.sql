SELECT
    partition_date,
    snapshot_path,
    row_count,
    CASE
        WHEN NOT committed THEN 'stray'
        WHEN is_latest THEN 'keep_latest'
        WHEN version_no = 1 THEN 'keep_first'
        WHEN partition_date >= '2026-09-06' THEN 'keep_open'
        ELSE 'prune'
    END AS decision,
    if(version_no > 1, changes IS NULL, NULL) AS same_as_previous
FROM {{snapshot_inventory}} LEFT JOIN (
    SELECT partition_date, snapshot_path, count(*) AS changes
    FROM {{snapshot_revisions}}
    GROUP BY ALL
) USING (partition_date, snapshot_path)
