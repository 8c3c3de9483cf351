WITH checked AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN x END
            FOR x IN [trim(y, E' \t\r\n') FOR y IN [replace(rid, 'r', ''), commission]]] AS numbers
    FROM rep_records
)
SELECT file_name, pos, arrived_at,
       TRY_CAST(trunc(TRY_CAST(numbers[1] AS DECIMAL(38, 18))) AS BIGINT) AS rep_id,
       nullif(rep_name.first_name, '') AS first_name, nullif(rep_name.last_name, '') AS last_name,
       nullif(territory, '') AS territory, TRY_CAST(numbers[2] AS DOUBLE) AS commission
FROM checked
