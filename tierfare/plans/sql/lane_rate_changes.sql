-- Rates that differ between last month's and this month's rate card, per lane.
WITH cells AS (
    SELECT true AS is_new, ori_l2_name, dest_l2_name,
        unnest(['existing_rate', 'tier_1_rate', 'tier_2_rate', 'tier_3_rate', 'tier_4_rate', 'tier_5_rate']) AS rate_name,
        trim(replace(unnest([existing_rate, tier_1_rate, tier_2_rate, tier_3_rate, tier_4_rate, tier_5_rate]), ',', '')) AS t
    FROM lane_rates
    UNION ALL
    SELECT false, ori_l2_name, dest_l2_name,
        unnest(['existing_rate', 'tier_1_rate', 'tier_2_rate', 'tier_3_rate', 'tier_4_rate', 'tier_5_rate']),
        trim(replace(unnest([existing_rate, tier_1_rate, tier_2_rate, tier_3_rate, tier_4_rate, tier_5_rate]), ',', ''))
    FROM prior_lane_rates
),
rates AS (
    SELECT * EXCLUDE (t), CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS rate FROM cells
),
lanes AS (
    SELECT ori_l2_name, dest_l2_name, rate_name,
        coalesce(list_sort(list(DISTINCT rate) FILTER (WHERE NOT is_new AND rate IS NOT NULL)), []) AS old_rates,
        coalesce(list_sort(list(DISTINCT rate) FILTER (WHERE is_new AND rate IS NOT NULL)), []) AS new_rates,
        bool_and(is_new) AS added, NOT bool_or(is_new) AS dropped
    FROM rates GROUP BY ori_l2_name, dest_l2_name, rate_name
)
SELECT ori_l2_name, dest_l2_name, rate_name,
    CASE WHEN added THEN 'added' WHEN dropped THEN 'dropped' ELSE 'changed' END AS kind, old_rates, new_rates,
    CASE WHEN len(old_rates) = 1 AND len(new_rates) = 1 THEN new_rates[1] - old_rates[1] END AS rate_change
FROM lanes WHERE old_rates <> new_rates
