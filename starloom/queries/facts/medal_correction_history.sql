WITH deliveries AS (
    SELECT athlete_id, year, season, city, sport, event, landed_at, max(medal) AS medal
    FROM typed_results
    WHERE athlete_id IS NOT NULL AND year IS NOT NULL AND season IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT * EXCLUDE (landed_at, medal),
           landed_at AS corrected_at, lag(landed_at) OVER result AS previous_at,
           lag(medal) OVER result AS old_medal, medal AS new_medal
    FROM deliveries
    WINDOW result AS (PARTITION BY athlete_id, year, season, city, sport, event ORDER BY landed_at)
)
SELECT *, row_number() OVER (
    PARTITION BY athlete_id, year, season, city, sport, event ORDER BY corrected_at
)::INTEGER AS correction_no
FROM steps
WHERE previous_at IS NOT NULL AND old_medal IS DISTINCT FROM new_medal
