SELECT xxh64([athlete_id::VARCHAR, '2026-04-01 00:00:00']) AS athlete_sk, *,
       TIMESTAMP '2026-04-01' AS effective_from, NULL::TIMESTAMP AS effective_to, true AS is_current
FROM latest_athletes AS d
WHERE NOT EXISTS (
    SELECT 1 FROM dim_athlete AS s
    WHERE s.athlete_id = d.athlete_id AND s.is_current
      AND [ifnull(s.height, -1), ifnull(s.weight, -1)]
          = [ifnull(d.height, -1), ifnull(d.weight, -1)]
)
