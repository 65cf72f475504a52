-- Lines and old fees per origin and destination billing zone.
WITH s AS (
    SELECT from_billing_zone, to_billing_zone, count(*) AS lines,
        CAST(coalesce(sum(delivery_fee), 0) AS DECIMAL(38,2)) AS delivery_fee,
        CAST(coalesce(sum(billing_weight), 0) AS DECIMAL(38,6)) AS kg
    FROM parcels GROUP BY from_billing_zone, to_billing_zone
)
SELECT *, CASE WHEN kg <> 0 THEN CAST(delivery_fee AS DOUBLE) / CAST(kg AS DOUBLE) END AS fee_per_kg FROM s
