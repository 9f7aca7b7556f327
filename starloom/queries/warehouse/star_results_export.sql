SELECT athlete_id, full_name, sex, birth_year, height, weight, is_current,
       year, season, city, sport, event, medal, load_ts
FROM star
