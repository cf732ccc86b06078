WITH states AS (SELECT *, if(json_valid(state_json), state_json, NULL) AS state FROM table_specs),
specs AS (
    SELECT spec_id, feed, connection_id, log_end AS bound_lsn,
           CASE WHEN json_type(state, '/last_lsn') = 'VARCHAR'
                 AND regexp_full_match(state ->> '/last_lsn', '[0-9a-fA-F]{20}')
                THEN lower(state ->> '/last_lsn')
           END AS saved_lsn
    FROM states JOIN feeds USING (connection_id, source_table) JOIN log_ends USING (connection_id)
),
log_starts AS (SELECT connection_id, min(cdc_start_lsn) AS log_start FROM commits GROUP BY ALL)
SELECT spec_id, saved_lsn, bound_lsn, count(cdc_start_lsn) AS pending_changes, min(commit_time) AS oldest_pending,
       coalesce(saved_lsn < log_start, false) AS log_gap
FROM specs LEFT JOIN log_starts USING (connection_id)
LEFT JOIN all_log c ON c.feed = specs.feed AND cdc_start_lsn > coalesce(saved_lsn, '') AND cdc_start_lsn <= bound_lsn
GROUP BY ALL
