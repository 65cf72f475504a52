-- Per extract file: lines, parcels, time span, late, repeated and incomplete lines.
WITH firsts AS (
    SELECT tracking_id, min(extract_file) AS first_file FROM parcels WHERE tracking_id IS NOT NULL GROUP BY tracking_id
)
SELECT p.extract_file, count(*) AS lines, count(DISTINCT p.tracking_id) AS parcels,
    count(*) FILTER (WHERE p.tracking_id IS NULL) AS null_tracking,
    min(create_time) AS first_created, max(create_time) AS last_created,
    count(*) FILTER (WHERE create_time < TIMESTAMP '2026-11-01 00:00:00') AS late,
    count(*) FILTER (WHERE f.first_file < p.extract_file) AS seen_before,
    count(*) FILTER (WHERE billing_weight IS NULL) AS null_weight
FROM parcels p LEFT JOIN firsts f ON p.tracking_id = f.tracking_id
GROUP BY p.extract_file
