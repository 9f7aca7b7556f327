SELECT cluster_id,
       last(full_name ORDER BY effective_from, full_name)
           FILTER (lower(trim(full_name, ' ' || chr(9))) NOT IN ('', 'name withheld')) AS full_name,
       last(sex ORDER BY effective_from, sex) FILTER (sex <> '') AS sex,
       last(birth_year ORDER BY effective_from, birth_year)
           FILTER (birth_year IS NOT NULL) AS birth_year,
       last(height ORDER BY effective_from, height)
           FILTER (isfinite(height) AND height > 0) AS height,
       last(weight ORDER BY effective_from, weight)
           FILTER (isfinite(weight) AND weight > 0) AS weight,
       min(effective_from) AS first_seen,
       count(*) AS versions,
       count(DISTINCT athlete_id) > 1 AS has_aliases
FROM dim_athlete
JOIN (SELECT athlete_id, min(other) AS cluster_id FROM same_person GROUP BY ALL) USING (athlete_id)
GROUP BY cluster_id
