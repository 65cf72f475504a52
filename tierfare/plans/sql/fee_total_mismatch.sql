-- Lines whose total differs from the sum of their fees.
WITH s AS (
    SELECT *, CAST(coalesce(delivery_fee, 0) + coalesce(cod_fee, 0) + coalesce(insurance_fee, 0)
        + coalesce(rts_fee, 0) + coalesce(handling_fee, 0) AS DECIMAL(38,2)) AS fee_sum
    FROM parcels
)
SELECT tracking_id, extract_file, last_calculated_date, total, fee_sum,
    CAST(total - fee_sum AS DECIMAL(38,2)) AS difference
FROM s WHERE total IS NULL OR total <> fee_sum
