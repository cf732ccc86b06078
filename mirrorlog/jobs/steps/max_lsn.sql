SELECT connection_id, log_end AS max_lsn FROM log_ends
