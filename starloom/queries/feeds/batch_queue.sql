WITH stamped AS (
    SELECT *, try_strptime(
        regexp_extract(file_name, '(\d\d-\d\d-\d{4}_\d\d_\d\d)\.csv$', 1), '%d-%m-%Y_%H_%M'
    ) AS written_at
    FROM waiting_files
)
SELECT file_name, feed, modified_at, written_at, place::INTEGER AS queue_position, is_newest,
       EXISTS (
           SELECT 1 FROM stamped AS ahead
           WHERE ahead.feed = own.feed AND ahead.place < own.place
             AND ahead.written_at > own.written_at
       ) AS is_late
FROM stamped AS own
