-- Lines with a missing, zero or negative weight.
SELECT tracking_id, extract_file, last_calculated_date, legacy_shipper_id, billing_weight,
    CASE WHEN billing_weight IS NULL THEN 'missing' WHEN billing_weight = 0 THEN 'zero' ELSE 'negative' END AS problem
FROM parcels WHERE billing_weight IS NULL OR billing_weight <= 0
