SELECT workstation_id, account_id, sum(direction)::BIGINT AS entry_count,
       sum(direction * coalesce(amount, 0)) AS balance
FROM (SELECT *, if(cdc_operation IN (1, 3), -1, 1) AS direction FROM ledger_log)
GROUP BY ALL
