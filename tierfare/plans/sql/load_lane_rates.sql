-- The rate card with its six rates read as whole numbers and the unreadable ones named.
WITH cleaned AS (
    SELECT lane_code, ori_l2_name, dest_l2_name, region_grouping, intra_island,
        trim(replace(existing_rate, ',', '')) AS t0, trim(replace(tier_1_rate, ',', '')) AS t1,
        trim(replace(tier_2_rate, ',', '')) AS t2, trim(replace(tier_3_rate, ',', '')) AS t3,
        trim(replace(tier_4_rate, ',', '')) AS t4, trim(replace(tier_5_rate, ',', '')) AS t5
    FROM lane_rates
),
parsed AS (
    SELECT lane_code, ori_l2_name AS origin, dest_l2_name AS destination, region_grouping AS lane_region, intra_island,
        CASE WHEN regexp_full_match(t0, '-?[0-9]+') THEN TRY_CAST(t0 AS BIGINT) END AS rate_0,
        CASE WHEN regexp_full_match(t1, '-?[0-9]+') THEN TRY_CAST(t1 AS BIGINT) END AS rate_1,
        CASE WHEN regexp_full_match(t2, '-?[0-9]+') THEN TRY_CAST(t2 AS BIGINT) END AS rate_2,
        CASE WHEN regexp_full_match(t3, '-?[0-9]+') THEN TRY_CAST(t3 AS BIGINT) END AS rate_3,
        CASE WHEN regexp_full_match(t4, '-?[0-9]+') THEN TRY_CAST(t4 AS BIGINT) END AS rate_4,
        CASE WHEN regexp_full_match(t5, '-?[0-9]+') THEN TRY_CAST(t5 AS BIGINT) END AS rate_5
    FROM cleaned
)
SELECT *,
    list_filter(['rate_0', 'rate_1', 'rate_2', 'rate_3', 'rate_4', 'rate_5'],
        lambda name, i: [rate_0, rate_1, rate_2, rate_3, rate_4, rate_5][i] IS NULL) AS bad_rates
FROM parsed
