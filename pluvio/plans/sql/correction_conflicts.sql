, ups AS (
    SELECT obs_id, lower(regexp_replace(column_name, '^\s+|\s+$', '', 'g')) AS column_name, corrected_at,
           correction_id, new_value
    FROM corrections
    WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'update' AND column_name IS NOT NULL
)
SELECT obs_id, column_name, corrected_at, count(*) AS n, max(correction_id) AS kept_id,
       (count(DISTINCT new_value) + max(CASE WHEN new_value IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values
FROM ups
GROUP BY obs_id, column_name, corrected_at
HAVING count(*) >= 2
