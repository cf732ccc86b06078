WITH lags AS (
    SELECT commit_time::DATE AS commit_day, (epoch_us(min(landed_at)) - epoch_us(commit_time)) / 1e6 AS seconds
    FROM valid_lines JOIN pos_commits USING (cdc_start_lsn)
    GROUP BY cdc_start_lsn, cdc_seqval, cdc_operation, commit_time
)
SELECT commit_day, count(*) AS change_count,
       list(seconds ORDER BY seconds)[ceil(0.5 * count(*))::BIGINT] AS median_seconds,
       list(seconds ORDER BY seconds)[ceil(0.95 * count(*))::BIGINT] AS p95_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (seconds > 7200) AS slow_count
FROM lags GROUP BY commit_day
