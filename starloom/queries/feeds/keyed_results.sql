SELECT * FROM typed_results
WHERE athlete_id IS NOT NULL AND year IS NOT NULL AND season IS NOT NULL AND city IS NOT NULL
