-- Saved corrections whose tracking id matches no parcel line of the month.
WITH saved AS (
{{saved_result_rows}}
)
SELECT result_id, row_index, tracking_id, order_granular_status, updated_at_ts FROM saved s
WHERE tracking_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM parcels p WHERE p.tracking_id = s.tracking_id)
