WITH runs AS (
    SELECT athlete_id, count(*) AS years
    FROM (
        SELECT athlete_id, year - row_number() OVER (PARTITION BY athlete_id ORDER BY year) AS run
        FROM (SELECT DISTINCT athlete_id, year FROM star WHERE is_medal)
    )
    GROUP BY athlete_id, run
)
SELECT athlete_id, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT games_sk) AS games_count, count(DISTINCT sport) AS sports,
       count(DISTINCT (games_sk, sport, event)) AS contests,
       count(DISTINCT (games_sk, sport, event)) FILTER (is_medal) AS medal_contests,
       CASE WHEN bool_or(medal = 'Gold') THEN 'Gold'
            WHEN bool_or(medal = 'Silver') THEN 'Silver'
            WHEN bool_or(medal = 'Bronze') THEN 'Bronze' END AS best_medal,
       coalesce((SELECT max(years) FROM runs WHERE runs.athlete_id = star.athlete_id), 0)::INTEGER
           AS longest_streak
FROM star WHERE athlete_id IS NOT NULL GROUP BY athlete_id
