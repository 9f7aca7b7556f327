WITH athlete_keys AS (
    SELECT DISTINCT athlete_sk,
           xxh64([athlete_id::VARCHAR, strftime(effective_from, '%Y-%m-%d %H:%M:%S')]) AS new_key
    FROM dim_athlete WHERE athlete_id IS NOT NULL
),
games_keys AS (
    SELECT DISTINCT games_sk, xxh64([year::VARCHAR, season, city]) AS new_key FROM dim_games
)
SELECT *,
       (SELECT max(new_key) FROM athlete_keys AS k WHERE k.athlete_sk = f.athlete_sk
        HAVING count(*) = 1) AS new_athlete_sk,
       (SELECT max(new_key) FROM games_keys AS k WHERE k.games_sk = f.games_sk
        HAVING count(*) = 1) AS new_games_sk
FROM fact_results AS f
