WITH marked AS (
    SELECT *, coalesce(cdc_operation != 1 AND quantity <= 0, false) AS is_out,
           count(*) FILTER (NOT is_out) OVER balance AS run, lead(cdc_start_lsn) OVER balance AS next_lsn
    FROM stock_log
    WINDOW balance AS (PARTITION BY pr_key ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation)
),
periods AS (
    SELECT pr_key, row_number() OVER (PARTITION BY pr_key ORDER BY run) AS period_no,
           min(cdc_start_lsn) AS from_lsn, last(next_lsn ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation) AS to_lsn,
           count(*) AS change_count, min(quantity) AS lowest_quantity
    FROM marked WHERE is_out GROUP BY pr_key, run
)
SELECT periods.*, (epoch_us(ended.commit_time) - epoch_us(began.commit_time)) / 1e6 AS duration_seconds
FROM periods
LEFT JOIN acc_commits began ON began.cdc_start_lsn = from_lsn
LEFT JOIN acc_commits ended ON ended.cdc_start_lsn = to_lsn
