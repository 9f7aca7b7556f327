WITH kept AS (
    SELECT athlete_id, games_sk, sport, event, medal
    FROM typed_results
    JOIN dim_games USING (year, season, city)
    ANTI JOIN dim_athlete USING (athlete_id)
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, games_sk, sport, event ORDER BY landed_at, medal DESC
    ) = 1
),
delivered AS (
    SELECT * FROM typed_athletes
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id
        ORDER BY weight DESC, height DESC, birth_year DESC, full_name DESC, sex DESC
    ) = 1
)
SELECT athlete_id, year, season, city, sport, event, medal, TIMESTAMP '2026-04-01' AS load_ts,
       full_name, sex, birth_year, height, weight
FROM kept JOIN dim_games USING (games_sk) LEFT JOIN delivered USING (athlete_id)
