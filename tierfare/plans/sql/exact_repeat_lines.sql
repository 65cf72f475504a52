-- Lines delivered twice in identical form (all columns equal, nulls equal).
SELECT tracking_id, extract_file, last_calculated_date, count(*) AS copies
FROM parcels
GROUP BY legacy_shipper_id, shipper_name, billing_name, tracking_id, shipper_order_ref, order_granular_status, customer_name, delivery_type_name, delivery_type_id, service_type, service_level, parcel_size_id, billing_weight, create_time, delivery_date, from_city, from_billing_zone, origin_hub, l1_name, l2_name, l3_name, to_postcode, to_billing_zone, destination_hub, delivery_fee, cod_value, cod_fee, insured_value, insurance_fee, rts_fee, handling_fee, total, script_id, script_version, last_calculated_date, extract_file
HAVING count(*) >= 2
