WITH stored AS (SELECT * FROM dim_athlete WHERE is_current AND athlete_id IS NOT NULL)
SELECT athlete_id,
       CASE WHEN count(d.file_name) = 0 THEN 'absent'
            WHEN count(s.athlete_sk) = 0 THEN 'new'
            WHEN bool_or([ifnull(s.height, -1), ifnull(s.weight, -1)]
                         <> [ifnull(d.height, -1), ifnull(d.weight, -1)]) THEN 'tracked'
            WHEN bool_or(s.full_name IS DISTINCT FROM d.full_name OR s.sex IS DISTINCT FROM d.sex
                         OR s.birth_year IS DISTINCT FROM d.birth_year) THEN 'untracked'
            ELSE 'unchanged' END AS change_kind,
       count(s.athlete_sk) AS current_rows, max(d.height) AS height, max(d.weight) AS weight
FROM newest_athletes AS d FULL JOIN stored AS s USING (athlete_id)
GROUP BY athlete_id
