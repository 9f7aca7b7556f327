SELECT * FROM (
    SELECT file_name, modified_at FROM batch_files
    UNION ALL
    SELECT file_name, modified_at FROM csv_uploads
)
WHERE file_name NOT IN (SELECT file_name FROM processed_files)
