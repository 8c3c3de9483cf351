SELECT file_name, rep_id, if(rep_id IS NULL, 'null_id', 'repeated') AS problem,
       count(*) AS records, min(pos) AS first_pos
FROM {{typed_reps}}
GROUP BY file_name, rep_id
HAVING rep_id IS NULL OR count(*) > 1
