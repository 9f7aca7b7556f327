WITH matched AS (
    SELECT *,
           athlete_id IS NOT NULL
           AND year IS NOT NULL AND season IS NOT NULL AND city IS NOT NULL AS keyed,
           (SELECT count(*) FROM dim_athlete AS a
            WHERE a.athlete_id = r.athlete_id AND a.is_current) AS athletes,
           (SELECT count(*) FROM dim_games AS g
            WHERE g.year = r.year AND g.season = r.season AND g.city = r.city) AS games
    FROM typed_results AS r
)
SELECT file_name, count(*) AS raw_rows,
       count(*) FILTER (NOT keyed) AS null_key_rows,
       count(*) FILTER (keyed AND athletes = 0) AS no_athlete_rows,
       count(*) FILTER (keyed AND athletes > 0 AND games = 0) AS no_games_rows,
       count(*) FILTER (athletes > 0 AND games > 0) AS resolved_rows,
       sum(athletes * games)::BIGINT AS fact_rows,
       count(*) - count(DISTINCT (athlete_id, year, season, city, sport, event, medal))
           AS repeated_rows
FROM matched GROUP BY file_name
