-- Forecast month-end volume and tier per region and day, scaled from the month before.
WITH report AS (
{{tier_report}}
),
days AS (SELECT unnest(range(1, 31)) AS d),
now_rows AS (
    SELECT r.region_group AS region, p.create_time FROM parcels p
    JOIN (SELECT DISTINCT l2_name, region_group FROM area_regions) r ON p.l2_name IS NOT DISTINCT FROM r.l2_name
    WHERE p.tracking_id IS NOT NULL
),
prior_rows AS (
    SELECT r.region_group AS region, p.create_time FROM prior_parcels p
    JOIN (SELECT DISTINCT l2_name, region_group FROM area_regions) r ON p.l2_name IS NOT DISTINCT FROM r.l2_name
    WHERE p.tracking_id IS NOT NULL
),
now_counts AS (
    SELECT region, d, count(*) AS n FROM now_rows, days
    WHERE create_time < TIMESTAMP '2026-11-01' + to_days(CAST(d AS INTEGER)) GROUP BY region, d
),
same_counts AS (
    SELECT region, d, count(*) AS n FROM prior_rows, days
    WHERE create_time < TIMESTAMP '2026-10-01' + to_days(CAST(d AS INTEGER)) GROUP BY region, d
),
rest_counts AS (
    SELECT region, d, count(*) AS n FROM prior_rows, days
    WHERE create_time < TIMESTAMP '2026-11-01' AND create_time >= TIMESTAMP '2026-11-01' - to_days(CAST(30 - d AS INTEGER))
    GROUP BY region, d
),
joined AS (
    SELECT report.*, days.d, coalesce(n.n, 0) AS so_far, coalesce(s.n, 0) AS same, coalesce(r.n, 0) AS rest
    FROM report CROSS JOIN days
    LEFT JOIN now_counts n ON n.region = report.region AND n.d = days.d
    LEFT JOIN same_counts s ON s.region = report.region AND s.d = days.d
    LEFT JOIN rest_counts r ON r.region = report.region AND r.d = days.d
),
forecasts AS (
    SELECT *, CASE WHEN same <> 0 THEN so_far + so_far * rest // same END AS forecast FROM joined
)
SELECT CAST(DATE '2026-10-31' + CAST(d AS INTEGER) AS DATE) AS day, region, so_far, forecast,
    CASE
        WHEN forecast IS NULL THEN NULL
        WHEN forecast < tier_1 THEN 'Existing Rate'
        WHEN forecast >= tier_1 AND forecast < tier_2 THEN 'Tier 1 Rate'
        WHEN forecast >= tier_2 AND forecast < tier_3 THEN 'Tier 2 Rate'
        WHEN forecast >= tier_3 AND forecast < tier_4 THEN 'Tier 3 Rate'
        WHEN forecast >= tier_4 AND forecast < tier_5 THEN 'Tier 4 Rate'
        ELSE 'Tier 5 Rate'
    END AS forecast_tier, tier AS final_tier
FROM forecasts
