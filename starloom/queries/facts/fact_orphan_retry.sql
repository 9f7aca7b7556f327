WITH timed AS (
    SELECT * EXCLUDE (file_name),
           CASE WHEN athlete_id IN (SELECT athlete_id FROM current_athlete_keys) THEN landed_at
                ELSE (
                    SELECT min(a.landed_at) FROM typed_athletes AS a
                    WHERE a.athlete_id = r.athlete_id
                ) END AS athlete_known,
           CASE WHEN EXISTS (
                    SELECT 1 FROM dim_games AS g
                    WHERE g.year = r.year AND g.season = r.season AND g.city = r.city
                ) THEN landed_at
                ELSE (
                    SELECT min(g.landed_at) FROM typed_games AS g
                    WHERE g.year = r.year AND g.season = r.season AND g.city = r.city
                ) END AS games_known
    FROM typed_results AS r
)
SELECT * EXCLUDE (athlete_known, games_known),
       CASE WHEN games_known <= landed_at THEN 'athlete'
            WHEN athlete_known <= landed_at THEN 'games'
            ELSE 'both' END AS waited_for,
       CASE WHEN athlete_known IS NOT NULL AND games_known IS NOT NULL
            THEN greatest(athlete_known, games_known) END AS released_at
FROM timed
WHERE (athlete_known <= landed_at AND games_known <= landed_at) IS NOT TRUE
