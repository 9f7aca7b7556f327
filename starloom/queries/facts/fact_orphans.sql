SELECT * FROM (
    SELECT * EXCLUDE (landed_at),
           CASE WHEN athlete_id IS NULL THEN 'null_key'
                WHEN NOT EXISTS (SELECT 1 FROM dim_athlete AS a WHERE a.athlete_id = r.athlete_id)
                THEN 'unknown'
                WHEN athlete_id NOT IN (SELECT athlete_id FROM current_athlete_keys)
                THEN 'no_current' END AS athlete_problem,
           CASE WHEN year IS NULL OR season IS NULL OR city IS NULL THEN 'null_key'
                WHEN NOT EXISTS (
                    SELECT 1 FROM dim_games AS g
                    WHERE g.year = r.year AND g.season = r.season AND g.city = r.city
                ) THEN 'unknown' END AS games_problem
    FROM typed_results AS r
)
WHERE athlete_problem IS NOT NULL OR games_problem IS NOT NULL
