WITH runs (run_no, bound) AS (
    VALUES (1, repeat('0', 20)), (2, '00020000000000000000'), (3, '00020080000000000000'), (4, repeat('f', 20))
),
replicas AS (
    SELECT * FROM (FROM bill_base UNION ALL FROM bill_log) JOIN runs ON cdc_start_lsn <= bound
    QUALIFY row_number() OVER (
        PARTITION BY run_no, pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
),
summaries AS (
    SELECT run_no, workstation_id, tran_date::DATE AS business_day,
           count(*) AS bills, sum(coalesce(total_amount, 0)) AS amount
    FROM replicas WHERE status = 'paid' GROUP BY ALL
)
SELECT run_no, workstation_id, business_day, sum(bills)::BIGINT AS bill_count, sum(amount) AS revenue
FROM (
    SELECT *, 0 AS old_bills, 0 AS old_amount FROM summaries
    UNION ALL
    SELECT run_no + 1, workstation_id, business_day, 0, 0, bills, amount FROM summaries WHERE run_no < 4
)
GROUP BY ALL
HAVING sum(bills) != sum(old_bills) OR sum(amount) != sum(old_amount)
