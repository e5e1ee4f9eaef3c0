-- Every message with its `payload`, which is null unless the value begins with an object that holds an object.
SELECT *, CASE WHEN json_type(envelope, '$.payload') = 'OBJECT' THEN envelope -> '$.payload' END AS payload
FROM (
    SELECT * EXCLUDE (parts),
           [text FOR text IN [array_to_string(parts[:n], '}') || '}' FOR n IN range(1, len(parts))]
            IF json_valid(text)][1]::JSON AS envelope
    FROM (SELECT *, string_split(value, '}') AS parts FROM trip_messages)
)
