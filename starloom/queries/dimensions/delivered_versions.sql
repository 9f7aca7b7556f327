SELECT xxh64([athlete_id::VARCHAR, '2026-04-01 00:00:00']) AS athlete_sk, *,
       TIMESTAMP '2026-04-01' AS effective_from, NULL::TIMESTAMP AS effective_to, true AS is_current
FROM latest_athletes
