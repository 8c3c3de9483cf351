SELECT arrived_at::DATE AS arrival_day, count(*) AS records,
       count(*) FILTER (sale_date IS NULL) AS undated,
       count(*) FILTER (arrived_at::DATE - sale_date > 30) AS stale,
       count(*) FILTER (total IS NULL) AS without_total,
       count(t.rep_id) - count(r.rep_id) AS unknown_rep
FROM {{typed_txns}} t LEFT JOIN stored_reps r ON r.rep_id = t.rep_id
GROUP BY arrival_day
