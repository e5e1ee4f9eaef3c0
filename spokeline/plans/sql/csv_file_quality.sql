SELECT file_name, coalesce(any_value(header_columns), 0) AS header_columns, count(line_no) AS records,
       count(*) FILTER (surplus < 0) AS short_records,
       count(*) FILTER (surplus > 0) AS long_records,
       count(*) FILTER (reject_reason = 'blank_field') AS blank_field,
       count(*) FILTER (reject_reason = 'bad_start_time') AS bad_start_time,
       count(line_no) FILTER (reject_reason IS NULL) AS valid_trips,
       count(line_no) FILTER (reject_reason IS NULL AND NOT has_duration) AS zeroed_durations
FROM (SELECT DISTINCT file_name FROM trip_csv_lines)
LEFT JOIN (SELECT file_name, len(fields) AS header_columns FROM ({{csv_cells}}) WHERE record_no = 0) USING (file_name)
LEFT JOIN ({{judged_records}}) USING (file_name)
GROUP BY file_name
