WITH versions AS (SELECT * FROM dim_athlete WHERE athlete_id IS NOT NULL),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(effective_from)), max(effective_from), INTERVAL 1 MONTH
    )) AS begins
    FROM versions
),
on_record AS (
    SELECT begins, athlete_id, weight
    FROM months
    JOIN versions ON effective_from <= begins AND coalesce(effective_to, 'infinity') > begins
    QUALIFY row_number() OVER (
        PARTITION BY begins, athlete_id ORDER BY effective_from DESC, weight DESC
    ) = 1
)
SELECT begins::DATE AS month_start, count(athlete_id) AS athletes,
       avg(weight) FILTER (isfinite(weight) AND weight > 0) AS avg_weight,
       (SELECT count(*) FROM versions WHERE date_trunc('month', effective_from) = begins) AS opened,
       (SELECT count(*) FROM versions WHERE date_trunc('month', effective_to) = begins) AS closed
FROM months LEFT JOIN on_record USING (begins)
GROUP BY begins
