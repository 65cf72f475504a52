-- Current state per tracking id: the winning parcels row, its version count and first creation.
SELECT * EXCLUDE (rn) FROM (
        SELECT *,
            count(*) OVER (PARTITION BY tracking_id) AS versions,
            min(create_time) OVER (PARTITION BY tracking_id) AS first_seen,
            row_number() OVER (PARTITION BY tracking_id ORDER BY last_calculated_date DESC NULLS LAST, extract_file DESC NULLS LAST, order_granular_status DESC NULLS LAST, billing_weight DESC NULLS LAST, legacy_shipper_id DESC NULLS LAST, from_city DESC NULLS LAST, l2_name DESC NULLS LAST, create_time DESC NULLS LAST, delivery_date DESC NULLS LAST) AS rn
        FROM parcels WHERE tracking_id IS NOT NULL
    ) WHERE rn = 1
