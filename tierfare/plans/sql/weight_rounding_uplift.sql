-- Kilograms and charges that weight rounding adds, per pricing region.
WITH priced AS (
{{priced}}
)
SELECT lane_region, count(*) AS lines,
    CAST(sum(billing_weight) AS DECIMAL(38,6)) AS raw_kg,
    CAST(sum(billable_weight) AS DECIMAL(38,6)) AS billable_kg,
    CAST(sum(billable_weight) - sum(billing_weight) AS DECIMAL(38,6)) AS uplift_kg,
    CAST(sum((billable_weight - billing_weight) * rate) AS DECIMAL(38,6)) AS uplift_charge
FROM priced WHERE reject_reason IS NULL AND billing_weight IS NOT NULL GROUP BY lane_region
