SELECT n.* EXCLUDE (as_of),
       CASE WHEN o.rep_id IS NULL THEN 'inserted'
            WHEN n.first_name IS DISTINCT FROM o.first_name
                OR n.last_name IS DISTINCT FROM o.last_name
                OR n.territory IS DISTINCT FROM o.territory
                OR n.commission IS DISTINCT FROM o.commission THEN 'updated'
            ELSE 'kept' END AS change
FROM {{latest_reps}} n LEFT JOIN stored_reps o ON n.rep_id = o.rep_id
