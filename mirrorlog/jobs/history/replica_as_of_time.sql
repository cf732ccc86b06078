WITH moment AS (
    SELECT coalesce(max(cdc_start_lsn), repeat('0', 20)) FROM pos_commits
    WHERE commit_time <= TIMESTAMP '2024-01-20 13:00:00'
)
SELECT * EXCLUDE (cdc_seqval, cdc_operation, cdc_update_mask), (FROM moment) AS as_of_lsn
FROM (FROM line_base UNION ALL FROM line_log WHERE cdc_start_lsn <= (FROM moment))
QUALIFY row_number() OVER (
    PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1 AND cdc_operation != 1
