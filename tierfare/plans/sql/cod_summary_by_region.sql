-- Cash-on-delivery values and fees per region (unmatched parcels under a null region).
WITH regioned AS (
{{regioned}}
)
SELECT region, count(*) FILTER (WHERE cod_value > 0) AS cod_lines,
    CAST(coalesce(sum(cod_value) FILTER (WHERE cod_value > 0), 0) AS DECIMAL(38,2)) AS cod_value,
    CAST(coalesce(sum(cod_fee) FILTER (WHERE cod_value > 0), 0) AS DECIMAL(38,2)) AS cod_fee,
    count(*) FILTER (WHERE cod_value > 0 AND order_granular_status = 'Returned to Sender') AS returned_cod
FROM regioned GROUP BY region
