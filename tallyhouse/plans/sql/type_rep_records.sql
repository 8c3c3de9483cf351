SELECT file_name, pos, rep_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       territory, commission
FROM {{typed_reps}}
