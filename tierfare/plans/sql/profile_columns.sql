-- Row count, and type, non-null and distinct counts of every column of the six inputs.
SELECT 'parcels' AS table_name, 'legacy_shipper_id' AS column_name, 1 AS position, 'bigint' AS type, count(*) AS rows, count(legacy_shipper_id) AS non_null, count(DISTINCT legacy_shipper_id) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'shipper_name' AS column_name, 2 AS position, 'string' AS type, count(*) AS rows, count(shipper_name) AS non_null, count(DISTINCT shipper_name) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'billing_name' AS column_name, 3 AS position, 'string' AS type, count(*) AS rows, count(billing_name) AS non_null, count(DISTINCT billing_name) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'tracking_id' AS column_name, 4 AS position, 'string' AS type, count(*) AS rows, count(tracking_id) AS non_null, count(DISTINCT tracking_id) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'shipper_order_ref' AS column_name, 5 AS position, 'string' AS type, count(*) AS rows, count(shipper_order_ref) AS non_null, count(DISTINCT shipper_order_ref) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'order_granular_status' AS column_name, 6 AS position, 'string' AS type, count(*) AS rows, count(order_granular_status) AS non_null, count(DISTINCT order_granular_status) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'customer_name' AS column_name, 7 AS position, 'string' AS type, count(*) AS rows, count(customer_name) AS non_null, count(DISTINCT customer_name) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'delivery_type_name' AS column_name, 8 AS position, 'string' AS type, count(*) AS rows, count(delivery_type_name) AS non_null, count(DISTINCT delivery_type_name) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'delivery_type_id' AS column_name, 9 AS position, 'bigint' AS type, count(*) AS rows, count(delivery_type_id) AS non_null, count(DISTINCT delivery_type_id) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'service_type' AS column_name, 10 AS position, 'string' AS type, count(*) AS rows, count(service_type) AS non_null, count(DISTINCT service_type) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'service_level' AS column_name, 11 AS position, 'string' AS type, count(*) AS rows, count(service_level) AS non_null, count(DISTINCT service_level) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'parcel_size_id' AS column_name, 12 AS position, 'bigint' AS type, count(*) AS rows, count(parcel_size_id) AS non_null, count(DISTINCT parcel_size_id) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'billing_weight' AS column_name, 13 AS position, 'decimal(18,6)' AS type, count(*) AS rows, count(billing_weight) AS non_null, count(DISTINCT billing_weight) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'create_time' AS column_name, 14 AS position, 'timestamp_ntz' AS type, count(*) AS rows, count(create_time) AS non_null, count(DISTINCT create_time) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'delivery_date' AS column_name, 15 AS position, 'timestamp_ntz' AS type, count(*) AS rows, count(delivery_date) AS non_null, count(DISTINCT delivery_date) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'from_city' AS column_name, 16 AS position, 'string' AS type, count(*) AS rows, count(from_city) AS non_null, count(DISTINCT from_city) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'from_billing_zone' AS column_name, 17 AS position, 'string' AS type, count(*) AS rows, count(from_billing_zone) AS non_null, count(DISTINCT from_billing_zone) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'origin_hub' AS column_name, 18 AS position, 'string' AS type, count(*) AS rows, count(origin_hub) AS non_null, count(DISTINCT origin_hub) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'l1_name' AS column_name, 19 AS position, 'string' AS type, count(*) AS rows, count(l1_name) AS non_null, count(DISTINCT l1_name) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'l2_name' AS column_name, 20 AS position, 'string' AS type, count(*) AS rows, count(l2_name) AS non_null, count(DISTINCT l2_name) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'l3_name' AS column_name, 21 AS position, 'string' AS type, count(*) AS rows, count(l3_name) AS non_null, count(DISTINCT l3_name) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'to_postcode' AS column_name, 22 AS position, 'string' AS type, count(*) AS rows, count(to_postcode) AS non_null, count(DISTINCT to_postcode) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'to_billing_zone' AS column_name, 23 AS position, 'string' AS type, count(*) AS rows, count(to_billing_zone) AS non_null, count(DISTINCT to_billing_zone) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'destination_hub' AS column_name, 24 AS position, 'string' AS type, count(*) AS rows, count(destination_hub) AS non_null, count(DISTINCT destination_hub) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'delivery_fee' AS column_name, 25 AS position, 'decimal(18,2)' AS type, count(*) AS rows, count(delivery_fee) AS non_null, count(DISTINCT delivery_fee) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'cod_value' AS column_name, 26 AS position, 'decimal(18,2)' AS type, count(*) AS rows, count(cod_value) AS non_null, count(DISTINCT cod_value) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'cod_fee' AS column_name, 27 AS position, 'decimal(18,2)' AS type, count(*) AS rows, count(cod_fee) AS non_null, count(DISTINCT cod_fee) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'insured_value' AS column_name, 28 AS position, 'decimal(18,2)' AS type, count(*) AS rows, count(insured_value) AS non_null, count(DISTINCT insured_value) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'insurance_fee' AS column_name, 29 AS position, 'decimal(18,2)' AS type, count(*) AS rows, count(insurance_fee) AS non_null, count(DISTINCT insurance_fee) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'rts_fee' AS column_name, 30 AS position, 'decimal(18,2)' AS type, count(*) AS rows, count(rts_fee) AS non_null, count(DISTINCT rts_fee) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'handling_fee' AS column_name, 31 AS position, 'decimal(18,2)' AS type, count(*) AS rows, count(handling_fee) AS non_null, count(DISTINCT handling_fee) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'total' AS column_name, 32 AS position, 'decimal(18,2)' AS type, count(*) AS rows, count(total) AS non_null, count(DISTINCT total) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'script_id' AS column_name, 33 AS position, 'bigint' AS type, count(*) AS rows, count(script_id) AS non_null, count(DISTINCT script_id) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'script_version' AS column_name, 34 AS position, 'string' AS type, count(*) AS rows, count(script_version) AS non_null, count(DISTINCT script_version) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'last_calculated_date' AS column_name, 35 AS position, 'timestamp_ntz' AS type, count(*) AS rows, count(last_calculated_date) AS non_null, count(DISTINCT last_calculated_date) AS distinct_values FROM parcels
UNION ALL
SELECT 'parcels' AS table_name, 'extract_file' AS column_name, 36 AS position, 'string' AS type, count(*) AS rows, count(extract_file) AS non_null, count(DISTINCT extract_file) AS distinct_values FROM parcels
UNION ALL
SELECT 'extract_lines' AS table_name, 'file_name' AS column_name, 1 AS position, 'string' AS type, count(*) AS rows, count(file_name) AS non_null, count(DISTINCT file_name) AS distinct_values FROM extract_lines
UNION ALL
SELECT 'extract_lines' AS table_name, 'line_number' AS column_name, 2 AS position, 'bigint' AS type, count(*) AS rows, count(line_number) AS non_null, count(DISTINCT line_number) AS distinct_values FROM extract_lines
UNION ALL
SELECT 'extract_lines' AS table_name, 'line' AS column_name, 3 AS position, 'string' AS type, count(*) AS rows, count(line) AS non_null, count(DISTINCT line) AS distinct_values FROM extract_lines
UNION ALL
SELECT 'saved_results' AS table_name, 'result_id' AS column_name, 1 AS position, 'bigint' AS type, count(*) AS rows, count(result_id) AS non_null, count(DISTINCT result_id) AS distinct_values FROM saved_results
UNION ALL
SELECT 'saved_results' AS table_name, 'query_id' AS column_name, 2 AS position, 'bigint' AS type, count(*) AS rows, count(query_id) AS non_null, count(DISTINCT query_id) AS distinct_values FROM saved_results
UNION ALL
SELECT 'saved_results' AS table_name, 'job_status' AS column_name, 3 AS position, 'int' AS type, count(*) AS rows, count(job_status) AS non_null, count(DISTINCT job_status) AS distinct_values FROM saved_results
UNION ALL
SELECT 'saved_results' AS table_name, 'fetched_at' AS column_name, 4 AS position, 'timestamp_ntz' AS type, count(*) AS rows, count(fetched_at) AS non_null, count(DISTINCT fetched_at) AS distinct_values FROM saved_results
UNION ALL
SELECT 'saved_results' AS table_name, 'parameters' AS column_name, 5 AS position, 'string' AS type, count(*) AS rows, count(parameters) AS non_null, count(DISTINCT parameters) AS distinct_values FROM saved_results
UNION ALL
SELECT 'saved_results' AS table_name, 'body' AS column_name, 6 AS position, 'string' AS type, count(*) AS rows, count(body) AS non_null, count(DISTINCT body) AS distinct_values FROM saved_results
UNION ALL
SELECT 'area_regions' AS table_name, 'map_row' AS column_name, 1 AS position, 'bigint' AS type, count(*) AS rows, count(map_row) AS non_null, count(DISTINCT map_row) AS distinct_values FROM area_regions
UNION ALL
SELECT 'area_regions' AS table_name, 'l1_name' AS column_name, 2 AS position, 'string' AS type, count(*) AS rows, count(l1_name) AS non_null, count(DISTINCT l1_name) AS distinct_values FROM area_regions
UNION ALL
SELECT 'area_regions' AS table_name, 'l2_name' AS column_name, 3 AS position, 'string' AS type, count(*) AS rows, count(l2_name) AS non_null, count(DISTINCT l2_name) AS distinct_values FROM area_regions
UNION ALL
SELECT 'area_regions' AS table_name, 'area_code' AS column_name, 4 AS position, 'string' AS type, count(*) AS rows, count(area_code) AS non_null, count(DISTINCT area_code) AS distinct_values FROM area_regions
UNION ALL
SELECT 'area_regions' AS table_name, 'billing_zone' AS column_name, 5 AS position, 'string' AS type, count(*) AS rows, count(billing_zone) AS non_null, count(DISTINCT billing_zone) AS distinct_values FROM area_regions
UNION ALL
SELECT 'area_regions' AS table_name, 'region_group' AS column_name, 6 AS position, 'string' AS type, count(*) AS rows, count(region_group) AS non_null, count(DISTINCT region_group) AS distinct_values FROM area_regions
UNION ALL
SELECT 'area_regions' AS table_name, 'l3_note' AS column_name, 7 AS position, 'string' AS type, count(*) AS rows, count(l3_note) AS non_null, count(DISTINCT l3_note) AS distinct_values FROM area_regions
UNION ALL
SELECT 'volume_tiers' AS table_name, 'dest_island' AS column_name, 1 AS position, 'string' AS type, count(*) AS rows, count(dest_island) AS non_null, count(DISTINCT dest_island) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'tier_1' AS column_name, 2 AS position, 'bigint' AS type, count(*) AS rows, count(tier_1) AS non_null, count(DISTINCT tier_1) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'tier_2' AS column_name, 3 AS position, 'bigint' AS type, count(*) AS rows, count(tier_2) AS non_null, count(DISTINCT tier_2) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'tier_3' AS column_name, 4 AS position, 'bigint' AS type, count(*) AS rows, count(tier_3) AS non_null, count(DISTINCT tier_3) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'tier_4' AS column_name, 5 AS position, 'bigint' AS type, count(*) AS rows, count(tier_4) AS non_null, count(DISTINCT tier_4) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'tier_5' AS column_name, 6 AS position, 'bigint' AS type, count(*) AS rows, count(tier_5) AS non_null, count(DISTINCT tier_5) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'contract_code' AS column_name, 7 AS position, 'string' AS type, count(*) AS rows, count(contract_code) AS non_null, count(DISTINCT contract_code) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'effective_month' AS column_name, 8 AS position, 'string' AS type, count(*) AS rows, count(effective_month) AS non_null, count(DISTINCT effective_month) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'cycle' AS column_name, 9 AS position, 'string' AS type, count(*) AS rows, count(cycle) AS non_null, count(DISTINCT cycle) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'remarks' AS column_name, 10 AS position, 'string' AS type, count(*) AS rows, count(remarks) AS non_null, count(DISTINCT remarks) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'volume_tiers' AS table_name, 'approved_by' AS column_name, 11 AS position, 'string' AS type, count(*) AS rows, count(approved_by) AS non_null, count(DISTINCT approved_by) AS distinct_values FROM volume_tiers
UNION ALL
SELECT 'lane_rates' AS table_name, 'lane_code' AS column_name, 1 AS position, 'string' AS type, count(*) AS rows, count(lane_code) AS non_null, count(DISTINCT lane_code) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'ori_l2_name' AS column_name, 2 AS position, 'string' AS type, count(*) AS rows, count(ori_l2_name) AS non_null, count(DISTINCT ori_l2_name) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'dest_l2_name' AS column_name, 3 AS position, 'string' AS type, count(*) AS rows, count(dest_l2_name) AS non_null, count(DISTINCT dest_l2_name) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'ori_l1_name' AS column_name, 4 AS position, 'string' AS type, count(*) AS rows, count(ori_l1_name) AS non_null, count(DISTINCT ori_l1_name) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'dest_l1_name' AS column_name, 5 AS position, 'string' AS type, count(*) AS rows, count(dest_l1_name) AS non_null, count(DISTINCT dest_l1_name) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'existing_rate' AS column_name, 6 AS position, 'string' AS type, count(*) AS rows, count(existing_rate) AS non_null, count(DISTINCT existing_rate) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'tier_1_rate' AS column_name, 7 AS position, 'string' AS type, count(*) AS rows, count(tier_1_rate) AS non_null, count(DISTINCT tier_1_rate) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'tier_2_rate' AS column_name, 8 AS position, 'string' AS type, count(*) AS rows, count(tier_2_rate) AS non_null, count(DISTINCT tier_2_rate) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'tier_3_rate' AS column_name, 9 AS position, 'string' AS type, count(*) AS rows, count(tier_3_rate) AS non_null, count(DISTINCT tier_3_rate) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'tier_4_rate' AS column_name, 10 AS position, 'string' AS type, count(*) AS rows, count(tier_4_rate) AS non_null, count(DISTINCT tier_4_rate) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'tier_5_rate' AS column_name, 11 AS position, 'string' AS type, count(*) AS rows, count(tier_5_rate) AS non_null, count(DISTINCT tier_5_rate) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'region_grouping' AS column_name, 12 AS position, 'string' AS type, count(*) AS rows, count(region_grouping) AS non_null, count(DISTINCT region_grouping) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'intra_island' AS column_name, 13 AS position, 'string' AS type, count(*) AS rows, count(intra_island) AS non_null, count(DISTINCT intra_island) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'service_code' AS column_name, 14 AS position, 'string' AS type, count(*) AS rows, count(service_code) AS non_null, count(DISTINCT service_code) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'lead_time_days' AS column_name, 15 AS position, 'string' AS type, count(*) AS rows, count(lead_time_days) AS non_null, count(DISTINCT lead_time_days) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'min_weight' AS column_name, 16 AS position, 'string' AS type, count(*) AS rows, count(min_weight) AS non_null, count(DISTINCT min_weight) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'remarks' AS column_name, 17 AS position, 'string' AS type, count(*) AS rows, count(remarks) AS non_null, count(DISTINCT remarks) AS distinct_values FROM lane_rates
UNION ALL
SELECT 'lane_rates' AS table_name, 'last_update' AS column_name, 18 AS position, 'string' AS type, count(*) AS rows, count(last_update) AS non_null, count(DISTINCT last_update) AS distinct_values FROM lane_rates
