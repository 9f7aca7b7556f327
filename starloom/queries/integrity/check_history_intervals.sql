WITH spans AS (
    SELECT *, coalesce(effective_to, 'infinity') AS ends, ends <= effective_from AS is_empty
    FROM dim_athlete WHERE athlete_id IS NOT NULL
),
reaches AS (
    SELECT *, max(ends) OVER (
        PARTITION BY athlete_id, is_empty ORDER BY effective_from, ends
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM spans
)
SELECT athlete_id, count(*) AS versions,
       count(*) FILTER (is_empty) AS empty_versions,
       count(*) FILTER (is_current <> (effective_to IS NULL)) AS wrong_flags,
       count(*) FILTER (NOT is_empty AND effective_from < reach) AS overlap_count,
       count(*) FILTER (NOT is_empty AND effective_from > reach) AS gap_count
FROM reaches
GROUP BY athlete_id
HAVING empty_versions + wrong_flags + overlap_count + gap_count > 0
