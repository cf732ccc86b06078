SELECT feed, min(cdc_start_lsn) AS min_lsn FROM feeds LEFT JOIN all_stored USING (feed) GROUP BY feed
