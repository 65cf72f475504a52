-- Parcel lines the monthly run cannot price, with the reason.
WITH priced AS (
{{priced}}
)
SELECT tracking_id, extract_file, last_calculated_date, from_city, l2_name, volume_region, lane_region, tier,
    reject_reason
FROM priced WHERE reject_reason IS NOT NULL
