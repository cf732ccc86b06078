WITH schedules AS (SELECT feed, unnest([5, 60, 1440]) AS interval_minutes FROM feeds WHERE is_busy),
merges AS (
    SELECT feed, interval_minutes, count(*) AS changes, count(DISTINCT row_key) AS size
    FROM schedules JOIN all_log USING (feed) WHERE commit_time IS NOT NULL
    GROUP BY feed, interval_minutes, time_bucket(to_minutes(interval_minutes), commit_time)
)
SELECT feed, interval_minutes, coalesce(sum(changes), 0)::BIGINT AS change_count, count(size) AS busy_periods,
       coalesce(sum(size), 0)::BIGINT AS merged_rows, coalesce(max(size), 0) AS largest_merge
FROM schedules LEFT JOIN merges USING (feed, interval_minutes) GROUP BY ALL
