WITH statements AS (
    SELECT DISTINCT games_sk, sport, event, athlete_id, medal
    FROM typed_results JOIN dim_games USING (year, season, city)
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY games_sk, sport, event)
)
SELECT * FROM fact_results AS f
ANTI JOIN statements AS s
  ON s.games_sk = f.games_sk
 AND s.sport IS NOT DISTINCT FROM f.sport AND s.event IS NOT DISTINCT FROM f.event
UNION ALL
SELECT athlete_sk, games_sk, sport, event, medal, TIMESTAMP '2026-04-01'
FROM statements JOIN current_athlete_keys USING (athlete_id)
