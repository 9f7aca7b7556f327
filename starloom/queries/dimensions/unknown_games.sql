SELECT xxh64([year::VARCHAR, season, city]) AS games_sk, *
FROM (SELECT year, season, city FROM typed_results EXCEPT SELECT year, season, city FROM dim_games)
WHERE year IS NOT NULL AND season IS NOT NULL AND city IS NOT NULL
