SELECT file_name, line_no,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
       [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM trip_csv_lines
WHERE line <> ''
