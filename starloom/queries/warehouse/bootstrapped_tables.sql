SELECT 'dim_athlete' AS table_name, count(*) AS row_count FROM dim_athlete
UNION ALL VALUES ('dim_games', 0), ('fact_results', 0)
