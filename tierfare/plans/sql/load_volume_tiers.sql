-- Threshold rows with missing, increasing and duplicate flags.
SELECT dest_island, tier_1, tier_2, tier_3, tier_4, tier_5,
    (tier_1 IS NULL OR tier_2 IS NULL OR tier_3 IS NULL OR tier_4 IS NULL OR tier_5 IS NULL) AS thresholds_missing,
    coalesce(tier_1 < tier_2 AND tier_2 < tier_3 AND tier_3 < tier_4 AND tier_4 < tier_5, false) AS increasing,
    count(*) OVER (PARTITION BY dest_island) > 1 AS duplicate
FROM volume_tiers
