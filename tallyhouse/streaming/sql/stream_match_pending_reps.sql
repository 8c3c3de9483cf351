SELECT file_name, pos, rep_id, total, if(delivered_at IS NULL, 'waiting', 'released') AS status,
       CASE WHEN delivered_at IS NOT NULL THEN greatest(arrived_at, delivered_at) END AS released_at
FROM {{typed_txns}}
LEFT JOIN (SELECT rep_id, min(arrived_at) AS delivered_at FROM {{typed_reps}} GROUP BY rep_id)
    USING (rep_id)
WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM stored_reps)
