SELECT pr_key, workstation_id, item_id, quantity, unit_cost, modified_at,
       count(*) FILTER (cdc_operation != 1) OVER balance AS version_no,
       cdc_start_lsn AS from_lsn, lead(cdc_start_lsn) OVER balance AS to_lsn,
       commit_time AS valid_from, lead(commit_time) OVER balance AS valid_to, to_lsn IS NULL AS is_current
FROM stock_log LEFT JOIN acc_commits USING (cdc_start_lsn)
WINDOW balance AS (PARTITION BY pr_key ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation)
QUALIFY cdc_operation != 1
