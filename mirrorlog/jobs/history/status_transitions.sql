WITH states AS (
    SELECT pr_key, cdc_start_lsn, if(cdc_operation = 1, 'deleted', coalesce(status, 'unknown')) AS state
    FROM bill_log
    QUALIFY row_number() OVER (
        PARTITION BY pr_key, cdc_start_lsn ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1
),
stays AS (
    SELECT * FROM states LEFT JOIN pos_commits USING (cdc_start_lsn)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY pr_key ORDER BY cdc_start_lsn)
),
moves AS (
    SELECT state AS from_state, lead(state) OVER bill AS to_state,
           (epoch_us(lead(commit_time) OVER bill) - epoch_us(commit_time)) / 1e6 AS seconds
    FROM stays WINDOW bill AS (PARTITION BY pr_key ORDER BY cdc_start_lsn)
)
SELECT from_state, to_state, count(*) AS transition_count, avg(seconds) AS mean_seconds
FROM moves WHERE to_state IS NOT NULL GROUP BY ALL
