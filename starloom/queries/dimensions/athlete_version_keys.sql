SELECT athlete_sk, CASE WHEN count(DISTINCT new_key) = 1 THEN max(new_key) END AS new_athlete_sk
FROM (
    SELECT athlete_sk,
           xxh64([athlete_id::VARCHAR, strftime(effective_from, '%Y-%m-%d %H:%M:%S')]) AS new_key
    FROM dim_athlete
)
GROUP BY athlete_sk
