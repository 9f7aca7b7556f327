WITH tallies AS (
    SELECT sport, athlete_id,
           count(*) FILTER (medal = 'Gold') AS gold,
           count(*) FILTER (medal = 'Silver') AS silver,
           count(*) FILTER (medal = 'Bronze') AS bronze
    FROM (SELECT DISTINCT athlete_id, games_sk, sport, event, medal FROM star WHERE is_medal)
    WHERE athlete_id IS NOT NULL AND sport IS NOT NULL
    GROUP BY ALL
),
latest_names AS (
    SELECT athlete_id, full_name FROM dim_athlete
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id ORDER BY effective_from DESC, full_name DESC
    ) = 1
)
SELECT sport,
       row_number() OVER (
           PARTITION BY sport ORDER BY gold DESC, silver DESC, bronze DESC, athlete_id
       )::INTEGER AS place,
       athlete_id, full_name, gold, silver, bronze
FROM tallies JOIN latest_names USING (athlete_id)
QUALIFY place <= 10
