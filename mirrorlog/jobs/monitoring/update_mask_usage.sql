WITH payload AS (
    SELECT feed, column_name, row_number() OVER (PARTITION BY feed ORDER BY ordinal_position)::INTEGER AS column_no
    FROM information_schema.columns JOIN feeds ON table_name = feed
    WHERE NOT starts_with(column_name, 'raw_')
),
updates AS (
    SELECT feed, ('0x0' || right(cdc_update_mask, 8))::BIGINT AS mask FROM all_log WHERE cdc_operation = 4
)
SELECT feed, column_name, column_no, count(*) FILTER ((mask >> (column_no - 1)) & 1 = 1) AS update_count,
       update_count / nullif(count(mask), 0) AS update_share
FROM payload LEFT JOIN updates USING (feed) GROUP BY feed, column_name, column_no
