-- Per shipper, pricing region and tier: the charge difference one tier up and one tier down.
WITH priced AS (
{{priced}}
),
tier_rates AS (
    SELECT lane_code, tier_number, CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS rate
    FROM (
        SELECT lane_code, unnest([0, 1, 2, 3, 4, 5]) AS tier_number, trim(replace(unnest(
            [existing_rate, tier_1_rate, tier_2_rate, tier_3_rate, tier_4_rate, tier_5_rate]), ',', '')) AS t
        FROM lane_rates
    )
),
numbered AS (
    SELECT *, CASE WHEN tier = 'Existing Rate' THEN 0 ELSE CAST(substr(tier, 6, 1) AS INTEGER) END AS tier_number
    FROM priced WHERE base_charge IS NOT NULL
)
SELECT p.legacy_shipper_id, p.lane_region, p.tier, count(*) AS lines, CAST(sum(p.base_charge) AS DECIMAL(38,6)) AS base_charge,
    CAST(sum(p.billable_weight * u.rate - p.base_charge) AS DECIMAL(38,6)) AS up_difference,
    count(*) FILTER (WHERE u.lane_code IS NOT NULL AND u.rate IS NULL) AS up_unreadable,
    CAST(sum(p.billable_weight * d.rate - p.base_charge) AS DECIMAL(38,6)) AS down_difference,
    count(*) FILTER (WHERE d.lane_code IS NOT NULL AND d.rate IS NULL) AS down_unreadable
FROM numbered p
LEFT JOIN tier_rates u ON p.lane_code = u.lane_code AND u.tier_number = p.tier_number + 1
LEFT JOIN tier_rates d ON p.lane_code = d.lane_code AND d.tier_number = p.tier_number - 1
GROUP BY p.legacy_shipper_id, p.lane_region, p.tier
