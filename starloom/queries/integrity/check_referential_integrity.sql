WITH matched AS (
    SELECT (SELECT count(*) FROM dim_athlete AS a WHERE a.athlete_sk = f.athlete_sk) AS athletes,
           (SELECT count(*) FROM dim_games AS g WHERE g.games_sk = f.games_sk) AS games
    FROM fact_results AS f
)
SELECT (SELECT count(*) FROM dim_athlete) AS athlete_rows,
       (SELECT count(*) FROM dim_games) AS games_rows,
       count(*) AS fact_rows,
       coalesce(sum(athletes * games), 0)::BIGINT AS join_rows,
       count(*) FILTER (athletes = 0) AS no_athlete,
       count(*) FILTER (games = 0) AS no_games,
       count(*) FILTER (athletes = 0 OR games = 0) AS orphans,
       count(*) FILTER (athletes * games > 1) AS fanned_out,
       orphans = 0 AND fanned_out = 0 AS passed
FROM matched
