WITH cells AS ({{csv_records}})
{{judged}}
