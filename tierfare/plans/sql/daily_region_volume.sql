-- Parcels per region and creation day, with the running tier volume.
WITH regioned AS (
{{regioned}}
),
d AS (
    SELECT region, CAST(create_time AS DATE) AS day, count(*) AS lines, count(tracking_id) AS volume
    FROM regioned WHERE region IS NOT NULL GROUP BY region, CAST(create_time AS DATE)
)
SELECT *, CAST(sum(volume) OVER (PARTITION BY region ORDER BY day) AS BIGINT) AS cumulative_volume FROM d
