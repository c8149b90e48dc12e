SELECT line_id, feed, load_date, reason, bad_column, line_text FROM ${parsed_lines} WHERE reason IS NOT NULL
