SELECT * EXCLUDE (landed_at) FROM typed_results JOIN dim_games USING (year, season, city)
