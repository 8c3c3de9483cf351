SELECT *, row_number() OVER (ORDER BY file_name, pos) AS place
FROM {{typed_txns}}
WHERE rep_id IS NULL OR rep_id IN (SELECT rep_id FROM stored_reps)
