WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, modified_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM line_log WHERE cdc_operation IN (2, 4) AND modified_at IS NOT NULL
)
SELECT workstation_id, window_start,
       count(*) FILTER (cdc_operation = 2) AS insert_count, count(*) FILTER (cdc_operation = 4) AS update_count
FROM windowed GROUP BY ALL
