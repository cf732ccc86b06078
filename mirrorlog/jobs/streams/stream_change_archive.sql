SELECT *, commit_time::DATE AS commit_day FROM stock_log LEFT JOIN acc_commits USING (cdc_start_lsn)
