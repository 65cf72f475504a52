-- Change of each pricing region's charges between two months, and what it comes from.
WITH new_month AS (
    SELECT lane_region, count(*) AS lines, sum(billable_weight) AS weight, sum(base_charge) AS charge FROM (
{{priced}}
    ) WHERE base_charge IS NOT NULL GROUP BY lane_region
),
old_month AS (
    SELECT lane_region, count(*) AS lines, sum(billable_weight) AS weight, sum(base_charge) AS charge FROM (
{{prior_priced}}
    ) WHERE base_charge IS NOT NULL GROUP BY lane_region
),
both_months AS (
    SELECT coalesce(o.lane_region, n.lane_region) AS lane_region,
        coalesce(o.lines, 0) AS old_lines, coalesce(n.lines, 0) AS new_lines,
        CAST(coalesce(o.weight, 0) AS DECIMAL(38,6)) AS old_weight, CAST(coalesce(n.weight, 0) AS DECIMAL(38,6)) AS new_weight,
        CAST(coalesce(o.charge, 0) AS DECIMAL(38,6)) AS old_charge, CAST(coalesce(n.charge, 0) AS DECIMAL(38,6)) AS new_charge
    FROM old_month o FULL JOIN new_month n ON o.lane_region = n.lane_region
)
SELECT *, CAST(new_charge - old_charge AS DECIMAL(38,6)) AS charge_change,
    CASE WHEN old_lines <> 0 AND old_weight <> 0
        THEN old_charge::DOUBLE * (new_lines::DOUBLE / old_lines::DOUBLE - 1) END AS volume_effect,
    CASE WHEN old_lines <> 0 AND old_weight <> 0 THEN old_charge::DOUBLE
        * (new_weight::DOUBLE / old_weight::DOUBLE - new_lines::DOUBLE / old_lines::DOUBLE) END AS weight_effect,
    CASE WHEN old_lines <> 0 AND old_weight <> 0
        THEN new_charge::DOUBLE - old_charge::DOUBLE * (new_weight::DOUBLE / old_weight::DOUBLE) END AS rate_effect
FROM both_months
