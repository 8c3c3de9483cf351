WITH states AS (
    SELECT rep_id, territory, NULL::TIMESTAMP AS valid_from FROM stored_reps
    UNION ALL
    SELECT rep_id, territory, arrived_at FROM {{typed_reps}}
    WHERE rep_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rep_id, arrived_at ORDER BY file_name DESC, pos DESC) = 1
), starts AS (
    SELECT * FROM states
    WINDOW rep AS (PARTITION BY rep_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER rep = 1 OR territory IS DISTINCT FROM lag(territory) OVER rep
)
SELECT rep_id, (row_number() OVER rep)::INT AS version, territory, valid_from,
       lead(valid_from) OVER rep AS valid_to
FROM starts
WINDOW rep AS (PARTITION BY rep_id ORDER BY valid_from NULLS FIRST)
