WITH delivered AS (
    SELECT * FROM resolved_results
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, games_sk, sport, event ORDER BY landed_at DESC, medal DESC
    ) = 1
)
SELECT coalesce(f.athlete_sk, d.athlete_sk) AS athlete_sk,
       coalesce(f.games_sk, d.games_sk) AS games_sk,
       coalesce(f.sport, d.sport) AS sport,
       coalesce(f.event, d.event) AS event,
       CASE WHEN d.games_sk IS NULL THEN f.medal ELSE d.medal END AS medal,
       CASE WHEN f.games_sk IS NULL OR (d.games_sk IS NOT NULL AND d.medal IS DISTINCT FROM f.medal)
            THEN TIMESTAMP '2026-04-01' ELSE f.load_ts END AS load_ts
FROM owned_facts AS f
FULL JOIN delivered AS d
  ON f.athlete_id = d.athlete_id AND f.games_sk = d.games_sk
     AND f.sport IS NOT DISTINCT FROM d.sport AND f.event IS NOT DISTINCT FROM d.event
