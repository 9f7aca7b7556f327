SELECT r.* EXCLUDE (landed_at), a.athlete_sk
FROM typed_results AS r JOIN (SELECT * FROM dim_athlete WHERE is_current) AS a USING (athlete_id)
