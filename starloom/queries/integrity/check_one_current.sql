SELECT athlete_id, count(*) FILTER (is_current) AS current_records
FROM dim_athlete GROUP BY ALL HAVING current_records <> 1
