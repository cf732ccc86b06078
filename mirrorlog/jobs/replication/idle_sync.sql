WITH bounds AS (
    SELECT coalesce(max(cdc_start_lsn), repeat('0', 20)) AS feed_end, greatest(feed_end, (FROM acc_end)) AS bound
    FROM recipe_log
),
runs AS (
    SELECT 1 AS run_no, if(feed_end = repeat('0', 20), 'idle', 'merge') AS sync_mode, feed_end AS saved_lsn FROM bounds
    UNION ALL SELECT 2, if(feed_end = bound, 'idle', 'advance'), bound FROM bounds
    UNION ALL SELECT 3, 'idle', bound FROM bounds
)
SELECT *, (SELECT count(*) FROM recipes) AS replica_rows,
       (SELECT max(TIMESTAMP '2024-02-01') FROM recipes) AS last_sync_time
FROM runs
