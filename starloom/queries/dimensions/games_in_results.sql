SELECT xxh64([year::VARCHAR, season, city]) AS games_sk, *
FROM (SELECT DISTINCT year, season, city FROM typed_results)
WHERE year IS NOT NULL AND season IS NOT NULL AND city IS NOT NULL
