-- Rows and charges per billing month and bucket of two months in one table.
WITH months AS (
    SELECT '2026-11' AS billing_month, bucket, base_charge, return_charge FROM (
{{priced}}
    )
    UNION ALL
    SELECT '2026-10', bucket, base_charge, return_charge FROM (
{{prior_priced}}
    )
)
SELECT billing_month, bucket, count(*) AS rows, CAST(sum(base_charge) AS DECIMAL(38,6)) AS billed,
    CAST(sum(return_charge) AS DECIMAL(38,6)) AS returns_billed
FROM months GROUP BY billing_month, bucket
