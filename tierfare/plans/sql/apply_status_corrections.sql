-- Current parcel states with newer saved corrections merged in.
WITH saved AS (
{{saved_result_rows}}
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tracking_id
            ORDER BY updated_at_ts DESC, result_id DESC, row_index DESC) AS rn
        FROM saved WHERE tracking_id IS NOT NULL AND updated_at_ts IS NOT NULL
    ) WHERE rn = 1
),
cur AS (
{{current_state}}
)
SELECT c.tracking_id,
    CASE WHEN l.updated_at_ts > c.last_calculated_date
        THEN coalesce(l.order_granular_status, c.order_granular_status) ELSE c.order_granular_status END
        AS order_granular_status,
    CASE WHEN l.updated_at_ts > c.last_calculated_date
        THEN coalesce(l.billing_weight, c.billing_weight) ELSE c.billing_weight END AS billing_weight,
    c.last_calculated_date,
    CASE WHEN l.updated_at_ts > c.last_calculated_date THEN l.updated_at_ts END AS corrected_at,
    CASE WHEN l.updated_at_ts > c.last_calculated_date THEN 'correction' ELSE 'extract' END AS source
FROM cur c LEFT JOIN latest l ON c.tracking_id = l.tracking_id
