SELECT rep_id, first_name, last_name, territory, commission, arrived_at AS as_of
FROM (SELECT * FROM stored_reps UNION ALL BY NAME SELECT * FROM {{typed_reps}})
WHERE rep_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY rep_id ORDER BY arrived_at DESC NULLS LAST, file_name DESC, pos DESC
) = 1
