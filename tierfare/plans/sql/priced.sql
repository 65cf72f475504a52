-- Priced parcel lines: every parcels column plus lane, tier, rate, weight, charges, bucket and reject reason.
WITH pairs AS (
    SELECT DISTINCT l2_name, region_group FROM area_regions
),
regioned AS (
    SELECT p.*, r.region_group AS volume_region
    FROM parcels p LEFT JOIN pairs r ON p.l2_name IS NOT DISTINCT FROM r.l2_name
),
volumes AS (
    SELECT volume_region AS region, count(tracking_id) AS volume
    FROM regioned WHERE volume_region IS NOT NULL GROUP BY volume_region
),
tiers AS (
    SELECT v.region, t.dest_island,
        CASE
            WHEN v.volume < t.tier_1 THEN 'Existing Rate'
            WHEN v.volume >= t.tier_1 AND v.volume < t.tier_2 THEN 'Tier 1 Rate'
            WHEN v.volume >= t.tier_2 AND v.volume < t.tier_3 THEN 'Tier 2 Rate'
            WHEN v.volume >= t.tier_3 AND v.volume < t.tier_4 THEN 'Tier 3 Rate'
            WHEN v.volume >= t.tier_4 AND v.volume < t.tier_5 THEN 'Tier 4 Rate'
            ELSE 'Tier 5 Rate'
        END AS tier
    FROM volumes v LEFT JOIN volume_tiers t ON v.region = t.dest_island
),
laned AS (
    SELECT r.*, l.lane_code, l.region_grouping AS lane_region, l.intra_island,
        l.existing_rate, l.tier_1_rate, l.tier_2_rate, l.tier_3_rate, l.tier_4_rate, l.tier_5_rate,
        l.lane_code IS NOT NULL AS lane_hit
    FROM regioned r LEFT JOIN lane_rates l
        ON r.from_city = l.ori_l2_name AND r.l2_name = l.dest_l2_name
),
tiered AS (
    SELECT l.*, t.tier, t.dest_island, t.region IS NOT NULL AS tier_hit
    FROM laned l LEFT JOIN tiers t ON l.lane_region = t.region
),
selected AS (
    SELECT *,
        trim(replace(CASE tier
            WHEN 'Existing Rate' THEN existing_rate
            WHEN 'Tier 1 Rate' THEN tier_1_rate
            WHEN 'Tier 2 Rate' THEN tier_2_rate
            WHEN 'Tier 3 Rate' THEN tier_3_rate
            WHEN 'Tier 4 Rate' THEN tier_4_rate
            WHEN 'Tier 5 Rate' THEN tier_5_rate
        END, ',', '')) AS rate_text
    FROM tiered
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(rate_text, '-?[0-9]+') THEN TRY_CAST(rate_text AS BIGINT) END AS rate_value
    FROM selected
),
rejected AS (
    SELECT *,
        CASE
            WHEN NOT lane_hit THEN 'no_lane'
            WHEN NOT coalesce(tier_hit, false) THEN 'no_tier'
            WHEN rate_value IS NULL THEN 'bad_rate'
        END AS reject_reason
    FROM parsed
),
top AS (
    SELECT CAST(trunc(max(billing_weight)) AS BIGINT) AS n FROM parcels
),
weighed AS (
    SELECT rejected.*,
        CASE WHEN reject_reason IS NULL THEN rate_value END AS rate,
        CAST(CASE
            WHEN billing_weight IS NULL THEN NULL
            WHEN top.n >= 1 AND billing_weight <= top.n + 0.3
                THEN greatest(1, ceil(billing_weight - 0.3))
            ELSE billing_weight
        END AS DECIMAL(18,6)) AS billable_weight
    FROM rejected, top
),
charged AS (
    SELECT *, CAST(billable_weight * rate AS DECIMAL(38,6)) AS base_charge
    FROM weighed
)
SELECT
    charged.* EXCLUDE (rate_text, rate_value, lane_hit, tier_hit, existing_rate, tier_1_rate, tier_2_rate,
        tier_3_rate, tier_4_rate, tier_5_rate, dest_island),
    dest_island,
    CASE WHEN regexp_full_match(trim(replace(existing_rate, ',', '')), '-?[0-9]+')
        THEN TRY_CAST(trim(replace(existing_rate, ',', '')) AS BIGINT) END AS existing_rate_value,
    from_city || l2_name AS lane_key,
    CASE WHEN order_granular_status = 'Returned to Sender' AND intra_island = 'No'
        THEN CAST(base_charge * 1.25 AS DECIMAL(38,6)) END AS return_charge,
    CASE
        WHEN reject_reason IS NOT NULL THEN 'rejected'
        WHEN dest_island IS NULL THEN 'blank'
        WHEN dest_island IN ('Capital Metro', 'West Ridge', 'Central Basin', 'East Delta', 'Lotus Isle',
            'Amber Coast', 'Teak Frontier', 'Orchid Bay', 'Spice Chain', 'Reef Arc', 'Highland Reach')
            THEN replace(dest_island, ' ', '_')
        ELSE 'unlisted'
    END AS bucket
FROM charged
