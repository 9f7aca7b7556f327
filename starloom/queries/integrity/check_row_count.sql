SELECT 'dim_athlete' AS table_name, count(*) AS row_count FROM dim_athlete
UNION ALL SELECT 'dim_games', count(*) FROM dim_games
UNION ALL SELECT 'fact_results', count(*) FROM fact_results
