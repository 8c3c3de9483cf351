SELECT * FROM {{latest_reps}}
