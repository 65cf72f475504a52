-- Two months as delivered, and with every parcel in the month it was created in.
WITH
old AS (
    WITH parcels AS (
        SELECT * FROM main.prior_parcels
    ),
    volume_tiers AS (SELECT * FROM main.prior_volume_tiers),
    lane_rates AS (SELECT * FROM main.prior_lane_rates),
    report AS (
{{tier_report}}
    ),
    amounts AS (
        SELECT lane_region, sum(coalesce(return_charge, base_charge, 0)) AS amount FROM (
{{priced}}
        ) GROUP BY lane_region
    )
    SELECT '2026-10' AS billing_month, region, max(volume) AS volume,
        list_sort(list(DISTINCT tier)) AS tiers, coalesce(any_value(amount), 0) AS amount
    FROM report LEFT JOIN amounts ON region = lane_region GROUP BY region
),
new AS (
    WITH parcels AS (
        SELECT * FROM main.parcels
    ),
    report AS (
{{tier_report}}
    ),
    amounts AS (
        SELECT lane_region, sum(coalesce(return_charge, base_charge, 0)) AS amount FROM (
{{priced}}
        ) GROUP BY lane_region
    )
    SELECT '2026-11' AS billing_month, region, max(volume) AS volume,
        list_sort(list(DISTINCT tier)) AS tiers, coalesce(any_value(amount), 0) AS amount
    FROM report LEFT JOIN amounts ON region = lane_region GROUP BY region
),
created_old AS (
    WITH parcels AS (
        SELECT * FROM main.prior_parcels WHERE create_time < TIMESTAMP '2026-11-01'
        UNION ALL BY NAME SELECT * FROM main.parcels p WHERE create_time < TIMESTAMP '2026-11-01'
            AND NOT EXISTS (SELECT 1 FROM main.prior_parcels o WHERE o.tracking_id = p.tracking_id)
    ),
    volume_tiers AS (SELECT * FROM main.prior_volume_tiers),
    lane_rates AS (SELECT * FROM main.prior_lane_rates),
    report AS (
{{tier_report}}
    ),
    amounts AS (
        SELECT lane_region, sum(coalesce(return_charge, base_charge, 0)) AS amount FROM (
{{priced}}
        ) GROUP BY lane_region
    )
    SELECT '2026-10' AS billing_month, region, max(volume) AS volume,
        list_sort(list(DISTINCT tier)) AS tiers, coalesce(any_value(amount), 0) AS amount
    FROM report LEFT JOIN amounts ON region = lane_region GROUP BY region
),
created_new AS (
    WITH parcels AS (
        SELECT * FROM main.parcels WHERE create_time >= TIMESTAMP '2026-11-01'
        UNION ALL BY NAME SELECT * FROM main.prior_parcels WHERE create_time >= TIMESTAMP '2026-11-01'
    ),
    report AS (
{{tier_report}}
    ),
    amounts AS (
        SELECT lane_region, sum(coalesce(return_charge, base_charge, 0)) AS amount FROM (
{{priced}}
        ) GROUP BY lane_region
    )
    SELECT '2026-11' AS billing_month, region, max(volume) AS volume,
        list_sort(list(DISTINCT tier)) AS tiers, coalesce(any_value(amount), 0) AS amount
    FROM report LEFT JOIN amounts ON region = lane_region GROUP BY region
),
delivered AS (SELECT * FROM old UNION ALL SELECT * FROM new),
created AS (SELECT * FROM created_old UNION ALL SELECT * FROM created_new)
SELECT billing_month, region, coalesce(d.volume, 0) AS volume, coalesce(c.volume, 0) AS created_volume,
    coalesce(d.tiers, []) AS tiers, coalesce(c.tiers, []) AS created_tiers,
    CAST(coalesce(d.amount, 0) AS DECIMAL(38,6)) AS amount, CAST(coalesce(c.amount, 0) AS DECIMAL(38,6)) AS created_amount
FROM delivered d FULL JOIN created c USING (billing_month, region)
