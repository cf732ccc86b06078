WITH entries AS (
    SELECT * FROM ledger_log WHERE cdc_start_lsn <= (FROM acc_end)
    QUALIFY row_number() OVER (
        PARTITION BY pr_key_ledger ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
)
SELECT voucher_id, count(*) AS entry_count, sum(amount) AS imbalance, max(cdc_start_lsn) AS last_lsn
FROM entries WHERE voucher_id IS NOT NULL GROUP BY voucher_id HAVING imbalance != 0
