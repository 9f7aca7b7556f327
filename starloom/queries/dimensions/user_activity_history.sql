WITH sightings AS (
    SELECT user_id, event_type, value, ts AS effective_from
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts ORDER BY event_id DESC, event_type DESC, value DESC
    ) = 1
),
openings AS (
    SELECT * FROM sightings
    WINDOW history AS (PARTITION BY user_id ORDER BY effective_from)
    QUALIFY row_number() OVER history = 1
         OR event_type IS DISTINCT FROM lag(event_type) OVER history
)
SELECT *, lead(effective_from) OVER (PARTITION BY user_id ORDER BY effective_from) AS effective_to,
       effective_to IS NULL AS is_current
FROM openings
