WITH periods AS (
    SELECT *, unnest(['hour', 'day', 'total']) AS grain,
           unnest([date_trunc('hour', commit_time), date_trunc('day', commit_time), NULL]) AS period_start
    FROM all_log
)
SELECT feed, grain, period_start,
       count(*) FILTER (cdc_operation = 2) AS insert_count, count(*) FILTER (cdc_operation = 4) AS update_count,
       count(*) FILTER (cdc_operation = 1) AS delete_count, count(DISTINCT cdc_start_lsn) AS transaction_count
FROM periods WHERE grain = 'total' OR commit_time IS NOT NULL
GROUP BY ALL
