-- Rows stored per billing month and bucket after publishing the month.
WITH priced AS (
{{priced}}
)
SELECT '2026-11' AS billing_month, bucket, count(*) AS rows FROM priced GROUP BY bucket
