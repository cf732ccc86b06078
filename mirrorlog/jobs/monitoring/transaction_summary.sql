SELECT cdc_start_lsn,
       count(*) FILTER (feed = 'sale_changes') AS bill_changes,
       count(*) FILTER (feed = 'sale_detail_changes') AS line_changes,
       count(*) FILTER (feed = 'menu_item_changes') AS menu_changes,
       count(*) FILTER (cdc_operation = 1) AS delete_count, count(DISTINCT workstation_id) AS workstation_count,
       commit_time, (epoch_us(commit_time) - epoch_us(begin_time)) / 1e6 AS duration_seconds
FROM all_log WHERE connection_id = 'pos' GROUP BY ALL
