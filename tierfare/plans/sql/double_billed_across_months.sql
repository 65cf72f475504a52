-- Parcels billed in both months, with the lines and the amount of each.
WITH new_month AS (
    SELECT tracking_id, count(*) AS lines, sum(coalesce(return_charge, base_charge, 0)) AS amount FROM (
{{priced}}
    ) GROUP BY tracking_id
),
old_month AS (
    SELECT tracking_id, count(*) AS lines, sum(coalesce(return_charge, base_charge, 0)) AS amount FROM (
{{prior_priced}}
    ) GROUP BY tracking_id
)
SELECT n.tracking_id, o.lines AS old_lines, n.lines AS new_lines, CAST(o.amount AS DECIMAL(38,6)) AS old_amount,
    CAST(n.amount AS DECIMAL(38,6)) AS new_amount
FROM new_month n JOIN old_month o ON n.tracking_id = o.tracking_id
