-- Lines above the last rounding band, billed at their raw weight.
WITH f AS (SELECT CAST(trunc(max(billing_weight)) AS BIGINT) AS bf FROM parcels)
SELECT tracking_id, extract_file, last_calculated_date, billing_weight,
    CAST(greatest(1, ceil(billing_weight - 0.3)) AS DECIMAL(18,6)) AS rounded_weight
FROM parcels, f
WHERE billing_weight IS NOT NULL AND (f.bf < 1 OR billing_weight > f.bf + 0.3)
