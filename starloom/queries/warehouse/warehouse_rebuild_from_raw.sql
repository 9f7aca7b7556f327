SELECT r.athlete_id, r.year, r.season, r.city, r.sport, r.event, r.medal, r.landed_at AS load_ts,
       a.effective_from, a.height, a.weight
FROM typed_results AS r
ASOF JOIN landed_versions AS a ON a.athlete_id = r.athlete_id AND r.landed_at >= a.effective_from
WHERE EXISTS (
    SELECT 1 FROM typed_games AS g
    WHERE g.year = r.year AND g.season = r.season AND g.city = r.city AND g.landed_at <= r.landed_at
)
QUALIFY row_number() OVER (
    PARTITION BY r.athlete_id, r.year, r.season, r.city, r.sport, r.event
    ORDER BY r.landed_at, r.medal DESC
) = 1
