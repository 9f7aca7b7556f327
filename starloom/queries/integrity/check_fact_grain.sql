SELECT athlete_id, games_sk, sport, event, count(*) AS fact_rows,
       count(DISTINCT athlete_sk) AS versions, count(DISTINCT [medal]) AS medal_values,
       min(load_ts) AS first_load, max(load_ts) AS last_load
FROM owned_facts
WHERE athlete_id IS NOT NULL
GROUP BY ALL HAVING fact_rows > 1
