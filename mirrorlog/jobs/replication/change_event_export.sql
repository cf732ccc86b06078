WITH events AS (
    SELECT pr_key_ledger, cdc_start_lsn, cdc_seqval,
           CASE list(cdc_operation) WHEN [2] THEN 'create' WHEN [1] THEN 'delete' ELSE 'update' END AS event_type,
           max({'operation': cdc_operation, 'account_id': account_id, 'amount': amount})
               FILTER (cdc_operation IN (1, 3)) AS old,
           max({'operation': cdc_operation, 'account_id': account_id, 'amount': amount})
               FILTER (cdc_operation IN (2, 4)) AS new
    FROM ledger_log GROUP BY pr_key_ledger, cdc_start_lsn, cdc_seqval
)
SELECT pr_key_ledger, cdc_start_lsn, cdc_seqval, event_type,
       old IS NOT NULL AS has_before, new IS NOT NULL AS has_after,
       old.account_id AS before_account_id, new.account_id AS after_account_id,
       old.amount AS before_amount, new.amount AS after_amount, commit_time
FROM events LEFT JOIN acc_commits USING (cdc_start_lsn)
