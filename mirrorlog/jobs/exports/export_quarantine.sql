SELECT line_id, file_name, reason, line_text FROM export_lines WHERE reason IS NOT NULL
