SELECT commit_time::DATE AS commit_day, tran_date::DATE AS business_day, count(*) AS change_count,
       count(DISTINCT pr_key) AS bill_count, count(*) FILTER (cdc_operation = 1) AS delete_count
FROM bill_log JOIN pos_commits USING (cdc_start_lsn)
WHERE commit_day - business_day >= 2 GROUP BY ALL
