-- Billable weight under both rounding modes for every distinct raw weight.
WITH f AS (SELECT CAST(trunc(max(billing_weight)) AS BIGINT) AS bf FROM parcels)
SELECT billing_weight, count(*) AS rows,
    CAST(CASE WHEN f.bf >= 1 AND billing_weight <= f.bf + 0.3 THEN greatest(1, ceil(billing_weight - 0.3))
        ELSE billing_weight END AS DECIMAL(18,6)) AS billable_keep,
    CAST(greatest(1, ceil(billing_weight - 0.3)) AS DECIMAL(18,6)) AS billable_round
FROM parcels, f WHERE billing_weight IS NOT NULL GROUP BY billing_weight, f.bf
