-- Rated parcels: every parcel line priced at its lane's rate for its lane region's tier.
WITH priced AS (
{{priced}}
)
SELECT
    tracking_id, extract_file, last_calculated_date, order_granular_status, from_city, l2_name,
    billing_weight, volume_region, lane_key, lane_region, intra_island, tier,
    rate, billable_weight, base_charge, return_charge, bucket, reject_reason
FROM priced
