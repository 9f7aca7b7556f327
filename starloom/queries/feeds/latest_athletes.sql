SELECT * FROM latest_athletes
