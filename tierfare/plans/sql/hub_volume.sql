-- Lines, parcels, returns and kilograms per origin and destination hub.
SELECT origin_hub, destination_hub, count(*) AS lines, count(DISTINCT tracking_id) AS parcels,
    count(*) FILTER (WHERE order_granular_status = 'Returned to Sender') AS returns,
    CAST(sum(billing_weight) AS DECIMAL(38,6)) AS billable_kg
FROM parcels GROUP BY origin_hub, destination_hub
