WITH paid AS (
    SELECT pr_key, coalesce(total_amount, 0) AS billed FROM bills
    WHERE status = 'paid' AND tran_date >= TIMESTAMP '2024-01-01'
),
postings AS (
    SELECT sale_key, coalesce(sum(amount) FILTER (amount > 0), 0) AS posted,
           count(DISTINCT voucher_id) AS voucher_count
    FROM ledger WHERE sale_key IS NOT NULL GROUP BY sale_key
)
SELECT coalesce(pr_key, sale_key) AS bill_key,
       CASE WHEN sale_key IS NULL THEN 'unposted'
            WHEN pr_key IS NULL THEN 'no_paid_bill'
            WHEN billed != posted THEN 'amount_differs'
       END AS finding,
       billed, posted, voucher_count
FROM paid FULL JOIN postings ON pr_key = sale_key
WHERE finding IS NOT NULL
