-- Rated parcels with every weight band rounded, the heaviest included.
WITH priced AS (
{{priced}}
),
rounded AS (
    SELECT *, CAST(CASE WHEN billing_weight IS NOT NULL THEN greatest(1, ceil(billing_weight - 0.3)) END
        AS DECIMAL(18,6)) AS round_weight
    FROM priced
),
charged AS (
    SELECT *, CAST(round_weight * rate AS DECIMAL(38,6)) AS round_charge FROM rounded
)
SELECT tracking_id, extract_file, last_calculated_date, billing_weight, lane_key, tier, rate,
    round_weight AS billable_weight, round_charge AS base_charge,
    CASE WHEN order_granular_status = 'Returned to Sender' AND intra_island = 'No'
        THEN CAST(round_charge * 1.25 AS DECIMAL(38,6)) END AS return_charge,
    bucket, reject_reason
FROM charged
