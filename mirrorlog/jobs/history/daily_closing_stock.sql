SELECT day::DATE AS stock_day, pr_key, workstation_id, item_id, quantity, unit_cost,
       commit_time::DATE AS changed_on
FROM stock_log JOIN acc_commits USING (cdc_start_lsn)
JOIN range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) AS days (day) ON commit_time::DATE <= day
QUALIFY row_number() OVER (
    PARTITION BY day, pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1 AND cdc_operation != 1
