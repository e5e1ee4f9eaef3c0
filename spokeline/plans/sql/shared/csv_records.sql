WITH split AS ({{csv_cells}}),
named AS (
    SELECT record.file_name, record.line_no, record.record_no,
           len(record.fields) - len(head.fields) AS surplus,
           list_unique(head.fields) AS payload_fields,
           list_reverse(head.fields) AS names,
           list_reverse(list_resize(record.fields, len(head.fields), '')) AS texts
    FROM split AS record
    JOIN split AS head ON head.file_name = record.file_name AND head.record_no = 0
    WHERE record.record_no > 0
)
SELECT file_name, line_no, record_no, surplus, payload_fields,
       row_number() OVER (ORDER BY file_name, line_no) AS event_id,
       texts[list_position(names, 'trip_id')] AS trip_id,
       texts[list_position(names, 'start_time')] AS start_time,
       texts[list_position(names, 'end_time')] AS end_time,
       texts[list_position(names, 'bikeid')] AS bikeid,
       texts[list_position(names, 'tripduration')] AS tripduration,
       texts[list_position(names, 'from_station_id')] AS from_station_id,
       texts[list_position(names, 'from_station_name')] AS from_station_name,
       texts[list_position(names, 'to_station_id')] AS to_station_id,
       texts[list_position(names, 'to_station_name')] AS to_station_name,
       texts[list_position(names, 'usertype')] AS usertype,
       texts[list_position(names, 'birthyear')] AS birthyear,
       texts[list_position(names, 'note')] AS note
FROM named
