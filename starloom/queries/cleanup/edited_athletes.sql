SELECT a.* REPLACE (
    coalesce(d.full_name, a.full_name) AS full_name,
    coalesce(d.sex, a.sex) AS sex,
    coalesce(d.birth_year, a.birth_year) AS birth_year
)
FROM dim_athlete AS a
LEFT JOIN (SELECT *, true AS is_current FROM latest_athletes) AS d
  ON d.athlete_id = a.athlete_id AND d.is_current = a.is_current
     AND ifnull(d.height, -1) = ifnull(a.height, -1) AND ifnull(d.weight, -1) = ifnull(a.weight, -1)
