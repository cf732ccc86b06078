WITH hours AS (
    SELECT feed, unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR)) AS hour_start
    FROM feeds WHERE is_busy
),
counts AS (
    SELECT h.feed, hour_start, count(commit_time) AS change_count,
           quantile_disc(count(commit_time), 0.5) OVER (PARTITION BY h.feed, hour(hour_start)) AS usual_count
    FROM hours h LEFT JOIN all_log c ON c.feed = h.feed AND date_trunc('hour', commit_time) = hour_start
    GROUP BY h.feed, hour_start
)
SELECT *, quantile_disc(abs(change_count - usual_count), 0.5) OVER (PARTITION BY feed, hour(hour_start)) AS spread,
       CASE WHEN change_count - usual_count > greatest(4 * spread, 4) THEN 'high'
            WHEN usual_count - change_count > greatest(4 * spread, 4) THEN 'low'
       END AS alert
FROM counts
