WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY athlete_id ORDER BY effective_from, effective_to, height, weight
    ) AS place
    FROM (SELECT DISTINCT athlete_id, effective_from, effective_to, height, weight FROM dim_athlete)
)
SELECT a.athlete_id, b.effective_from AS changed_at,
       a.height AS old_height, b.height AS new_height,
       a.weight AS old_weight, b.weight AS new_weight,
       (b.effective_from::DATE - a.effective_from::DATE)::INTEGER AS days_held
FROM numbered AS a
JOIN numbered AS b ON b.athlete_id = a.athlete_id AND b.place = a.place + 1
WHERE [ifnull(a.height, -1), ifnull(a.weight, -1)]
      <> [ifnull(b.height, -1), ifnull(b.weight, -1)]
