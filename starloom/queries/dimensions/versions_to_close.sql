SELECT s.* REPLACE (TIMESTAMP '2026-04-01' AS effective_to, false AS is_current)
FROM dim_athlete AS s JOIN latest_athletes AS d ON d.athlete_id = s.athlete_id
WHERE s.is_current
  AND [ifnull(s.height, -1), ifnull(s.weight, -1)]
      <> [ifnull(d.height, -1), ifnull(d.weight, -1)]
