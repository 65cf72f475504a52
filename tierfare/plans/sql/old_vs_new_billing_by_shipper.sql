-- Old extract delivery fees against re-priced base charges, per shipper.
WITH priced AS (
{{priced}}
)
SELECT legacy_shipper_id, count(*) AS lines,
    CAST(coalesce(sum(delivery_fee), 0) AS DECIMAL(38,6)) AS old_fee,
    CAST(coalesce(sum(base_charge), 0) AS DECIMAL(38,6)) AS new_charge,
    CAST(coalesce(sum(base_charge), 0) - coalesce(sum(delivery_fee), 0) AS DECIMAL(38,6)) AS difference
FROM priced WHERE reject_reason IS NULL GROUP BY legacy_shipper_id
