WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY pr_key) AS changes
    FROM line_log WHERE cdc_start_lsn > '0001ff38000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1
)
SELECT coalesce(t.pr_key, w.pr_key) AS pr_key,
       CASE WHEN w.pr_key IS NULL THEN 'keep'
            WHEN w.cdc_operation = 1 THEN if(t.pr_key IS NULL, 'ignore', 'delete')
            ELSE if(t.pr_key IS NULL, 'insert', 'update')
       END AS merge_action,
       coalesce(changes, 0) AS change_count,
       t.amount AS old_amount,
       CASE WHEN w.pr_key IS NULL THEN t.amount WHEN w.cdc_operation != 1 THEN w.amount END AS new_amount
FROM line_base t FULL JOIN winners w ON t.pr_key = w.pr_key
