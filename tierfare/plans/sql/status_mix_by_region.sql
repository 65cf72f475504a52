-- Lines per region and status as written, with each status's share of the region.
WITH regioned AS (
{{regioned}}
),
m AS (SELECT region, order_granular_status, count(*) AS lines FROM regioned GROUP BY region, order_granular_status)
SELECT *, lines / sum(lines) OVER (PARTITION BY region) AS share FROM m
