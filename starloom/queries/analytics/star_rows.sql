SELECT a.*, g.*, f.* EXCLUDE (athlete_sk, games_sk)
FROM fact_results AS f JOIN dim_athlete AS a USING (athlete_sk) JOIN dim_games AS g USING (games_sk)
