-- What repeated tracking ids add to each shipper's bill beyond each parcel's current version.
WITH priced AS (
{{priced}}
),
cur AS (
{{current_state}}
),
copies AS (
    SELECT c.tracking_id, count(*) AS n
    FROM parcels p JOIN cur c ON p.legacy_shipper_id IS NOT DISTINCT FROM c.legacy_shipper_id AND p.shipper_name IS NOT DISTINCT FROM c.shipper_name AND p.billing_name IS NOT DISTINCT FROM c.billing_name AND p.tracking_id IS NOT DISTINCT FROM c.tracking_id AND p.shipper_order_ref IS NOT DISTINCT FROM c.shipper_order_ref AND p.order_granular_status IS NOT DISTINCT FROM c.order_granular_status AND p.customer_name IS NOT DISTINCT FROM c.customer_name AND p.delivery_type_name IS NOT DISTINCT FROM c.delivery_type_name AND p.delivery_type_id IS NOT DISTINCT FROM c.delivery_type_id AND p.service_type IS NOT DISTINCT FROM c.service_type AND p.service_level IS NOT DISTINCT FROM c.service_level AND p.parcel_size_id IS NOT DISTINCT FROM c.parcel_size_id AND p.billing_weight IS NOT DISTINCT FROM c.billing_weight AND p.create_time IS NOT DISTINCT FROM c.create_time AND p.delivery_date IS NOT DISTINCT FROM c.delivery_date AND p.from_city IS NOT DISTINCT FROM c.from_city AND p.from_billing_zone IS NOT DISTINCT FROM c.from_billing_zone AND p.origin_hub IS NOT DISTINCT FROM c.origin_hub AND p.l1_name IS NOT DISTINCT FROM c.l1_name AND p.l2_name IS NOT DISTINCT FROM c.l2_name AND p.l3_name IS NOT DISTINCT FROM c.l3_name AND p.to_postcode IS NOT DISTINCT FROM c.to_postcode AND p.to_billing_zone IS NOT DISTINCT FROM c.to_billing_zone AND p.destination_hub IS NOT DISTINCT FROM c.destination_hub AND p.delivery_fee IS NOT DISTINCT FROM c.delivery_fee AND p.cod_value IS NOT DISTINCT FROM c.cod_value AND p.cod_fee IS NOT DISTINCT FROM c.cod_fee AND p.insured_value IS NOT DISTINCT FROM c.insured_value AND p.insurance_fee IS NOT DISTINCT FROM c.insurance_fee AND p.rts_fee IS NOT DISTINCT FROM c.rts_fee AND p.handling_fee IS NOT DISTINCT FROM c.handling_fee AND p.total IS NOT DISTINCT FROM c.total AND p.script_id IS NOT DISTINCT FROM c.script_id AND p.script_version IS NOT DISTINCT FROM c.script_version AND p.last_calculated_date IS NOT DISTINCT FROM c.last_calculated_date AND p.extract_file IS NOT DISTINCT FROM c.extract_file
    GROUP BY c.tracking_id
),
tagged AS (
    SELECT p.legacy_shipper_id, p.tracking_id, p.base_charge, p.return_charge, c.tracking_id IS NOT NULL AS is_current
    FROM priced p LEFT JOIN cur c ON p.legacy_shipper_id IS NOT DISTINCT FROM c.legacy_shipper_id AND p.shipper_name IS NOT DISTINCT FROM c.shipper_name AND p.billing_name IS NOT DISTINCT FROM c.billing_name AND p.tracking_id IS NOT DISTINCT FROM c.tracking_id AND p.shipper_order_ref IS NOT DISTINCT FROM c.shipper_order_ref AND p.order_granular_status IS NOT DISTINCT FROM c.order_granular_status AND p.customer_name IS NOT DISTINCT FROM c.customer_name AND p.delivery_type_name IS NOT DISTINCT FROM c.delivery_type_name AND p.delivery_type_id IS NOT DISTINCT FROM c.delivery_type_id AND p.service_type IS NOT DISTINCT FROM c.service_type AND p.service_level IS NOT DISTINCT FROM c.service_level AND p.parcel_size_id IS NOT DISTINCT FROM c.parcel_size_id AND p.billing_weight IS NOT DISTINCT FROM c.billing_weight AND p.create_time IS NOT DISTINCT FROM c.create_time AND p.delivery_date IS NOT DISTINCT FROM c.delivery_date AND p.from_city IS NOT DISTINCT FROM c.from_city AND p.from_billing_zone IS NOT DISTINCT FROM c.from_billing_zone AND p.origin_hub IS NOT DISTINCT FROM c.origin_hub AND p.l1_name IS NOT DISTINCT FROM c.l1_name AND p.l2_name IS NOT DISTINCT FROM c.l2_name AND p.l3_name IS NOT DISTINCT FROM c.l3_name AND p.to_postcode IS NOT DISTINCT FROM c.to_postcode AND p.to_billing_zone IS NOT DISTINCT FROM c.to_billing_zone AND p.destination_hub IS NOT DISTINCT FROM c.destination_hub AND p.delivery_fee IS NOT DISTINCT FROM c.delivery_fee AND p.cod_value IS NOT DISTINCT FROM c.cod_value AND p.cod_fee IS NOT DISTINCT FROM c.cod_fee AND p.insured_value IS NOT DISTINCT FROM c.insured_value AND p.insurance_fee IS NOT DISTINCT FROM c.insurance_fee AND p.rts_fee IS NOT DISTINCT FROM c.rts_fee AND p.handling_fee IS NOT DISTINCT FROM c.handling_fee AND p.total IS NOT DISTINCT FROM c.total AND p.script_id IS NOT DISTINCT FROM c.script_id AND p.script_version IS NOT DISTINCT FROM c.script_version AND p.last_calculated_date IS NOT DISTINCT FROM c.last_calculated_date AND p.extract_file IS NOT DISTINCT FROM c.extract_file
    WHERE p.tracking_id IS NOT NULL
),
groups AS (
    SELECT t.legacy_shipper_id, t.tracking_id, t.is_current, k.n AS copies, count(*) AS lines,
        coalesce(sum(t.base_charge), 0) AS charge, coalesce(sum(t.return_charge), 0) AS returns
    FROM tagged t LEFT JOIN copies k ON t.tracking_id = k.tracking_id
    GROUP BY t.legacy_shipper_id, t.tracking_id, t.is_current, k.n
),
extra AS (
    SELECT legacy_shipper_id,
        sum(lines - CASE WHEN is_current THEN lines / copies ELSE 0 END) AS extra_lines,
        sum(charge - CASE WHEN is_current THEN charge / copies ELSE 0 END) AS extra_charge,
        sum(returns - CASE WHEN is_current THEN returns / copies ELSE 0 END) AS extra_returns
    FROM groups GROUP BY legacy_shipper_id
)
SELECT legacy_shipper_id, CAST(round(extra_lines) AS BIGINT) AS extra_lines,
    CAST(extra_charge AS DECIMAL(38,6)) AS extra_charge, CAST(extra_returns AS DECIMAL(38,6)) AS extra_returns
FROM extra WHERE extra_lines > 0
