-- Parcels each region needs to reach its next tier.
WITH report AS (
{{tier_report}}
),
nxt AS (
    SELECT region, volume, tier,
        CASE tier WHEN 'Existing Rate' THEN 'Tier 1 Rate' WHEN 'Tier 1 Rate' THEN 'Tier 2 Rate'
            WHEN 'Tier 2 Rate' THEN 'Tier 3 Rate' WHEN 'Tier 3 Rate' THEN 'Tier 4 Rate'
            WHEN 'Tier 4 Rate' THEN 'Tier 5 Rate' END AS next_tier,
        tier_1, tier_2, tier_3, tier_4, tier_5
    FROM report
)
SELECT region, volume, tier, next_tier,
    CASE next_tier WHEN 'Tier 1 Rate' THEN tier_1 WHEN 'Tier 2 Rate' THEN tier_2 WHEN 'Tier 3 Rate' THEN tier_3
        WHEN 'Tier 4 Rate' THEN tier_4 WHEN 'Tier 5 Rate' THEN tier_5 END AS next_threshold,
    CASE next_tier WHEN 'Tier 1 Rate' THEN tier_1 WHEN 'Tier 2 Rate' THEN tier_2 WHEN 'Tier 3 Rate' THEN tier_3
        WHEN 'Tier 4 Rate' THEN tier_4 WHEN 'Tier 5 Rate' THEN tier_5 END - volume AS parcels_needed
FROM nxt
