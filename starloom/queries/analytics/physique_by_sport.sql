WITH versions AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(height) AND height > 0 THEN height END AS height,
        CASE WHEN isfinite(weight) AND weight > 0 THEN weight END AS weight
    )
    FROM dim_athlete
)
SELECT sport, sex, count(*) AS results, avg(height) AS avg_height, avg(weight) AS avg_weight,
       stddev_samp(weight) AS sd_weight, avg(weight_now - weight) AS avg_weight_change
FROM fact_results
JOIN versions USING (athlete_sk)
LEFT JOIN (SELECT athlete_id, max(weight) AS weight_now FROM versions WHERE is_current GROUP BY ALL)
USING (athlete_id)
GROUP BY ALL
