WITH reported AS (
    SELECT * FROM ledger_log WHERE cdc_start_lsn <= '00020000000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY pr_key_ledger ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
)
SELECT workstation_id, account_id,
       coalesce(sum(amount) FILTER (NOT is_present), 0) AS reported_balance,
       coalesce(sum(amount) FILTER (is_present), 0) AS present_balance,
       present_balance - reported_balance AS restated_by
FROM (SELECT *, false AS is_present FROM reported UNION ALL SELECT *, true FROM ledger)
WHERE tran_date <= DATE '2024-01-15'
GROUP BY workstation_id, account_id
