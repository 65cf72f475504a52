-- Tiers of each threshold row as counted, and as counted once per parcel with clean spelling.
WITH report AS (
{{tier_report}}
),
volumes AS (SELECT DISTINCT region, volume FROM report),
cur AS (
{{current_state}}
),
pairs AS (
    SELECT DISTINCT lower(trim(regexp_replace(l2_name, '\s+', ' ', 'g'))) AS city, lower(trim(regexp_replace(region_group, '\s+', ' ', 'g'))) AS region FROM area_regions
),
clean AS (
    SELECT p.region, count(*) AS n FROM cur c JOIN pairs p ON lower(trim(regexp_replace(c.l2_name, '\s+', ' ', 'g'))) IS NOT DISTINCT FROM p.city GROUP BY p.region
),
counted AS (
    SELECT t.*, coalesce(v.volume, 0) AS volume, coalesce(c.n, 0) AS clean_volume
    FROM volume_tiers t LEFT JOIN volumes v ON t.dest_island = v.region
    LEFT JOIN clean c ON lower(trim(regexp_replace(t.dest_island, '\s+', ' ', 'g'))) = c.region
),
tiered AS (
    SELECT dest_island AS region, volume, CASE
        WHEN volume < tier_1 THEN 'Existing Rate'
        WHEN volume >= tier_1 AND volume < tier_2 THEN 'Tier 1 Rate'
        WHEN volume >= tier_2 AND volume < tier_3 THEN 'Tier 2 Rate'
        WHEN volume >= tier_3 AND volume < tier_4 THEN 'Tier 3 Rate'
        WHEN volume >= tier_4 AND volume < tier_5 THEN 'Tier 4 Rate'
        ELSE 'Tier 5 Rate'
    END AS tier, clean_volume, CASE
        WHEN clean_volume < tier_1 THEN 'Existing Rate'
        WHEN clean_volume >= tier_1 AND clean_volume < tier_2 THEN 'Tier 1 Rate'
        WHEN clean_volume >= tier_2 AND clean_volume < tier_3 THEN 'Tier 2 Rate'
        WHEN clean_volume >= tier_3 AND clean_volume < tier_4 THEN 'Tier 3 Rate'
        WHEN clean_volume >= tier_4 AND clean_volume < tier_5 THEN 'Tier 4 Rate'
        ELSE 'Tier 5 Rate'
    END AS clean_tier FROM counted
)
SELECT *, tier <> clean_tier AS tier_changed FROM tiered
