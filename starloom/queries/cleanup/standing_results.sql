SELECT * EXCLUDE (athlete_id) FROM owned_facts
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, games_sk, sport, event, if(athlete_id IS NULL, athlete_sk, NULL)
    ORDER BY load_ts DESC, medal DESC, athlete_sk DESC
) = 1
