SELECT athlete_id, count(*) AS current_rows, d.height, d.weight
FROM latest_athletes AS d JOIN dim_athlete AS s USING (athlete_id)
WHERE s.is_current
GROUP BY ALL
HAVING bool_or([ifnull(s.height, -1), ifnull(s.weight, -1)]
               <> [ifnull(d.height, -1), ifnull(d.weight, -1)])
