-- The batch's heaviest weight, where rounding stops, and the rows above it.
WITH f AS (
    SELECT max(billing_weight) AS mw, CAST(trunc(max(billing_weight)) AS BIGINT) AS bf FROM parcels
)
SELECT CAST(mw AS DECIMAL(18,6)) AS max_weight, bf AS band_floor,
    CASE WHEN bf >= 1 THEN CAST(bf + 0.3 AS DECIMAL(18,6)) END AS rounding_limit,
    (SELECT count(*) FROM parcels WHERE f.bf >= 1 AND billing_weight > f.bf + 0.3) AS rows_above,
    (SELECT count(*) FROM parcels WHERE billing_weight IS NULL) AS null_weights
FROM f
