WITH sides AS (
    SELECT athlete_id, games_sk, sport, event, medal, false AS is_new
    FROM owned_facts WHERE athlete_id IS NOT NULL
    UNION
    SELECT athlete_id, games_sk, sport, event, medal, true
    FROM newest_results
    JOIN current_athlete_keys USING (athlete_id)
    JOIN dim_games USING (year, season, city)
),
grains AS (
    SELECT games_sk,
           list(medal ORDER BY medal) FILTER (NOT is_new) AS old_medals,
           list(medal ORDER BY medal) FILTER (is_new) AS new_medals
    FROM sides GROUP BY athlete_id, games_sk, sport, event
)
SELECT games_sk,
       count(*) FILTER (old_medals IS NULL) AS added,
       count(*) FILTER (new_medals IS NULL) AS removed,
       count(*) FILTER (old_medals IS DISTINCT FROM new_medals) - added - removed AS corrected,
       count(*) FILTER (old_medals IS NOT DISTINCT FROM new_medals) AS unchanged
FROM grains GROUP BY games_sk
