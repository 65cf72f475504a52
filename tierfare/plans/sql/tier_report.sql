-- Tier report: volume per destination region and the price tier it earns.
WITH pairs AS (
    SELECT DISTINCT l2_name, region_group FROM area_regions
),
joined AS (
    SELECT p.tracking_id, r.region_group
    FROM parcels p LEFT JOIN pairs r ON p.l2_name IS NOT DISTINCT FROM r.l2_name
),
volumes AS (
    SELECT region_group AS region, count(tracking_id) AS volume
    FROM joined WHERE region_group IS NOT NULL GROUP BY region_group
)
SELECT
    v.region,
    v.volume,
    t.tier_1, t.tier_2, t.tier_3, t.tier_4, t.tier_5,
    t.contract_code,
    CASE
        WHEN v.volume < t.tier_1 THEN 'Existing Rate'
        WHEN v.volume >= t.tier_1 AND v.volume < t.tier_2 THEN 'Tier 1 Rate'
        WHEN v.volume >= t.tier_2 AND v.volume < t.tier_3 THEN 'Tier 2 Rate'
        WHEN v.volume >= t.tier_3 AND v.volume < t.tier_4 THEN 'Tier 3 Rate'
        WHEN v.volume >= t.tier_4 AND v.volume < t.tier_5 THEN 'Tier 4 Rate'
        ELSE 'Tier 5 Rate'
    END AS tier,
    (t.tier_1 IS NULL OR t.tier_2 IS NULL OR t.tier_3 IS NULL OR t.tier_4 IS NULL OR t.tier_5 IS NULL)
        AS thresholds_missing
FROM volumes v LEFT JOIN volume_tiers t ON v.region = t.dest_island
ORDER BY v.region
