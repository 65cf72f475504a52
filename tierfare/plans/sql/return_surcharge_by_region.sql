-- Returned parcels per pricing region: qualifying, exempt by flag, and status spelling variants.
WITH priced AS (
{{priced}}
)
SELECT lane_region,
    count(*) FILTER (WHERE order_granular_status = 'Returned to Sender' AND intra_island = 'No') AS qualifying,
    count(*) FILTER (WHERE order_granular_status = 'Returned to Sender' AND intra_island IS DISTINCT FROM 'No')
        AS flag_exempt,
    count(*) FILTER (WHERE lower(trim(order_granular_status)) = 'returned to sender'
        AND order_granular_status <> 'Returned to Sender') AS spelling_variant,
    CAST(coalesce(sum(return_charge - base_charge) FILTER (
        WHERE order_granular_status = 'Returned to Sender' AND intra_island = 'No'), 0) AS DECIMAL(38,6)) AS surcharge
FROM priced WHERE reject_reason IS NULL GROUP BY lane_region
