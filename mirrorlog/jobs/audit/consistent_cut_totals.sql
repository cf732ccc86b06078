WITH cut_bills AS (
    SELECT * FROM (FROM bill_base UNION ALL FROM bill_log WHERE cdc_start_lsn <= (FROM pos_end))
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
),
cut_lines AS (
    SELECT * FROM (FROM line_base UNION ALL FROM line_log WHERE cdc_start_lsn <= (FROM pos_end))
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
)
SELECT b.pr_key, total_amount, count(l.pr_key) AS line_count, coalesce(sum(amount), 0) AS line_total,
       coalesce(total_amount, 0) - line_total AS difference
FROM cut_bills b LEFT JOIN cut_lines l ON l.fr_key = b.pr_key
GROUP BY b.pr_key, total_amount
HAVING difference != 0
