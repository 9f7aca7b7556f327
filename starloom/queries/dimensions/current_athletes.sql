SELECT * FROM dim_athlete WHERE is_current
