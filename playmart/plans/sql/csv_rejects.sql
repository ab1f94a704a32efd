SELECT file_name, record_no, feed, reason, column_name, len(field)::INT AS field_count
FROM parsed_records
WHERE reason IS NOT NULL
