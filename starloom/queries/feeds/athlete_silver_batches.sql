SELECT * EXCLUDE (landed_at)
FROM athletes_per_file
JOIN (
    SELECT file_name, athlete_id, count(*) AS source_rows,
           count(DISTINCT (full_name, sex, birth_year, height, weight)) > 1 AS conflicting
    FROM typed_athletes GROUP BY file_name, athlete_id
) USING (file_name, athlete_id)
