WITH delivered AS (
    SELECT * FROM resolved_results
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, games_sk, sport, event ORDER BY landed_at, medal DESC
    ) = 1
)
SELECT * FROM fact_results
UNION ALL
SELECT athlete_sk, games_sk, sport, event, medal, TIMESTAMP '2026-04-01'
FROM delivered AS d
ANTI JOIN owned_facts AS f
  ON f.athlete_id = d.athlete_id AND f.games_sk = d.games_sk
     AND f.sport IS NOT DISTINCT FROM d.sport AND f.event IS NOT DISTINCT FROM d.event
