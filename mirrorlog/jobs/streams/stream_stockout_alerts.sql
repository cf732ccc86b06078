WITH levels AS (
    SELECT *, CASE WHEN cdc_operation = 1 THEN 'unknown' WHEN quantity <= 0 THEN 'out' ELSE 'stocked' END AS level
    FROM stock_log WHERE cdc_operation = 1 OR quantity IS NOT NULL
)
SELECT pr_key, workstation_id, item_id, quantity,
       CASE lag(level) OVER balance || ' to ' || level
           WHEN 'stocked to out' THEN 'ran_out' WHEN 'out to stocked' THEN 'restocked'
       END AS alert,
       cdc_start_lsn, cdc_seqval, cdc_operation
FROM levels
WINDOW balance AS (PARTITION BY pr_key ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation)
QUALIFY alert IS NOT NULL
