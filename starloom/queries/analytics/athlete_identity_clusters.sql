SELECT athlete_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM same_person GROUP BY athlete_id
