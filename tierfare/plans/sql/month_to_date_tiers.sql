-- Each region's volume and tier after every extract file of the month.
WITH regioned AS (
{{regioned}}
),
files AS (SELECT extract_file, row_number() OVER (ORDER BY extract_file) AS i FROM (SELECT DISTINCT extract_file FROM parcels)),
per_file AS (
    SELECT r.region, f.i, count(r.tracking_id) AS n
    FROM regioned r JOIN files f ON r.extract_file = f.extract_file
    WHERE r.region IS NOT NULL GROUP BY r.region, f.i
),
firsts AS (SELECT region, min(i) AS first_i FROM per_file GROUP BY region),
grid AS (SELECT g.region, f.i, f.extract_file FROM firsts g JOIN files f ON f.i >= g.first_i),
running AS (
    SELECT g.region, g.i, g.extract_file,
        sum(coalesce(p.n, 0)) OVER (PARTITION BY g.region ORDER BY g.i) AS volume
    FROM grid g LEFT JOIN per_file p ON p.region = g.region AND p.i = g.i
),
tiered AS (
    SELECT r.*, t.sheet_row,
        CASE
            WHEN r.volume < t.tier_1 THEN 'Existing Rate'
            WHEN r.volume >= t.tier_1 AND r.volume < t.tier_2 THEN 'Tier 1 Rate'
            WHEN r.volume >= t.tier_2 AND r.volume < t.tier_3 THEN 'Tier 2 Rate'
            WHEN r.volume >= t.tier_3 AND r.volume < t.tier_4 THEN 'Tier 3 Rate'
            WHEN r.volume >= t.tier_4 AND r.volume < t.tier_5 THEN 'Tier 4 Rate'
            ELSE 'Tier 5 Rate'
        END AS tier
    FROM running r LEFT JOIN (SELECT *, row_number() OVER () AS sheet_row FROM volume_tiers) t ON r.region = t.dest_island
    WHERE r.volume > 0
)
SELECT extract_file, region, CAST(volume AS BIGINT) AS volume, tier,
    coalesce(lag(tier) OVER (PARTITION BY region, sheet_row ORDER BY i) <> tier, false) AS tier_changed
FROM tiered
