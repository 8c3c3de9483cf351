WITH RECURSIVE served AS (
    SELECT DISTINCT rep_id, cus_id
    FROM stored_sales JOIN stored_reps USING (rep_id) JOIN stored_customers USING (cus_id)
), links AS (
    SELECT DISTINCT a.rep_id, b.rep_id AS other FROM served a JOIN served b USING (cus_id)
), reached(rep_id, origin) AS (
    SELECT rep_id, rep_id FROM stored_reps
    WHERE rep_id NOT IN (SELECT rep_id FROM links WHERE other < rep_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (rep_id)
), members AS (
    SELECT rep_id, min(origin) AS group_id FROM reached GROUP BY rep_id
)
SELECT *
FROM members JOIN (
    SELECT group_id, count(DISTINCT rep_id) AS group_reps, count(DISTINCT cus_id) AS group_customers
    FROM members LEFT JOIN served USING (rep_id)
    GROUP BY group_id
) USING (group_id)
