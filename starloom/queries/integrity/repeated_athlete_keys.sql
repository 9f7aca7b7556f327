SELECT athlete_sk, count(*) AS cnt FROM dim_athlete GROUP BY ALL HAVING cnt > 1
