SELECT feed, connection_id, min(cdc_start_lsn) AS min_lsn, max(cdc_start_lsn) AS max_lsn, log_end AS log_end_lsn,
       count(cdc_start_lsn) AS stored_rows,
       count(DISTINCT cdc_start_lsn || cdc_seqval || cdc_operation) AS distinct_changes,
       count(*) FILTER (cdc_start_lsn > log_end) AS rows_past_end
FROM feeds JOIN log_ends USING (connection_id) LEFT JOIN all_stored USING (feed)
GROUP BY feed, connection_id, log_end
