SELECT coalesce(c.athlete_sk, f.athlete_sk) AS athlete_sk, games_sk, sport, event, medal, load_ts,
       f.athlete_sk AS old_athlete_sk,
       CASE WHEN f.athlete_id IS NULL THEN 'no_athlete'
            WHEN c.athlete_sk IS NULL THEN 'no_current'
            WHEN c.athlete_sk = f.athlete_sk THEN 'kept'
            ELSE 'moved' END AS status
FROM owned_facts AS f LEFT JOIN current_athlete_keys AS c ON c.athlete_id = f.athlete_id
