SELECT * EXCLUDE (cdc_start_lsn, cdc_seqval, cdc_operation, cdc_update_mask, commit_time),
       cdc_operation = 1 AS is_deleted, if(cdc_operation = 1, commit_time, NULL) AS deleted_at
FROM (FROM bill_base UNION ALL FROM bill_log) LEFT JOIN pos_commits USING (cdc_start_lsn)
QUALIFY row_number() OVER (
    PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1
