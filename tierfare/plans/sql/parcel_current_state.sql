-- One current row per tracking id, the latest calculation winning.
WITH cur AS (
{{current_state}}
)
SELECT tracking_id, legacy_shipper_id, order_granular_status, billing_weight, from_city, l2_name, create_time,
    last_calculated_date, extract_file, versions, first_seen
FROM cur
