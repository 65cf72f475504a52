-- Rated lines per export bucket and billable weight.
WITH priced AS (
{{priced}}
)
SELECT bucket, billable_weight, count(*) AS lines, CAST(sum(base_charge) AS DECIMAL(38,6)) AS base_charge
FROM priced GROUP BY bucket, billable_weight
