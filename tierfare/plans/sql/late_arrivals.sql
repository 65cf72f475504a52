-- Lines created outside the billing month, with whole days outside it.
SELECT tracking_id, extract_file, create_time, last_calculated_date, l2_name,
    CASE WHEN create_time < TIMESTAMP '2026-11-01 00:00:00' THEN 'before' ELSE 'after' END AS side,
    CAST(floor(CASE WHEN create_time < TIMESTAMP '2026-11-01 00:00:00'
        THEN epoch(TIMESTAMP '2026-11-01 00:00:00') - epoch(create_time)
        ELSE epoch(create_time) - epoch(TIMESTAMP '2026-12-01 00:00:00') END / 86400) AS INTEGER) AS days_outside
FROM parcels
WHERE create_time < TIMESTAMP '2026-11-01 00:00:00' OR create_time >= TIMESTAMP '2026-12-01 00:00:00'
