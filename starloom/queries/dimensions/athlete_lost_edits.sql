SELECT DISTINCT * FROM (
    SELECT athlete_id, unnest(['full_name', 'sex', 'birth_year']) AS attribute,
           unnest([s.full_name, s.sex, s.birth_year::VARCHAR]) AS stored_value,
           unnest([d.full_name, d.sex, d.birth_year::VARCHAR]) AS delivered_value
    FROM dim_athlete AS s JOIN latest_athletes AS d USING (athlete_id)
    WHERE s.is_current
      AND [ifnull(s.height, -1), ifnull(s.weight, -1)]
          = [ifnull(d.height, -1), ifnull(d.weight, -1)]
)
WHERE stored_value IS DISTINCT FROM delivered_value
