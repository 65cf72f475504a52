-- Consecutive chunks of 500,000 rated lines per bucket in export order.
WITH priced AS (
{{priced}}
),
ordered AS (
    SELECT bucket, tracking_id,
        row_number() OVER (PARTITION BY bucket ORDER BY
            return_charge IS NULL, tracking_id ASC NULLS FIRST, extract_file ASC NULLS FIRST,
            last_calculated_date ASC NULLS FIRST, order_granular_status ASC NULLS FIRST, from_city ASC NULLS FIRST,
            l2_name ASC NULLS FIRST, billing_weight ASC NULLS FIRST, volume_region ASC NULLS FIRST,
            lane_key ASC NULLS FIRST, lane_region ASC NULLS FIRST, intra_island ASC NULLS FIRST,
            tier ASC NULLS FIRST, rate ASC NULLS FIRST, billable_weight ASC NULLS FIRST,
            base_charge ASC NULLS FIRST, return_charge ASC NULLS FIRST, reject_reason ASC NULLS FIRST) AS p
    FROM priced
),
chunked AS (SELECT *, CAST((p - 1) // 500000 + 1 AS INTEGER) AS chunk FROM ordered)
SELECT bucket, chunk, count(*) AS rows, first(tracking_id ORDER BY p) AS first_tracking_id,
    last(tracking_id ORDER BY p) AS last_tracking_id
FROM chunked GROUP BY bucket, chunk
