-- Creation-to-delivery hours per region over the current parcel states.
WITH cur AS (
{{current_state}}
),
r AS (
    SELECT c.*, p.region_group AS region
    FROM cur c LEFT JOIN (SELECT DISTINCT l2_name, region_group FROM area_regions) p
        ON c.l2_name IS NOT DISTINCT FROM p.l2_name
),
h AS (
    SELECT *, delivery_date IS NOT NULL AND delivery_date < create_time AS negative,
        (epoch_us(delivery_date) - epoch_us(create_time)) / 3600000000.0 AS hours
    FROM r WHERE region IS NOT NULL
)
SELECT region, count(*) AS parcels, count(delivery_date) AS delivered,
    count(*) FILTER (WHERE negative) AS negative,
    avg(hours) FILTER (WHERE delivery_date IS NOT NULL AND NOT negative) AS mean_hours,
    max(hours) FILTER (WHERE delivery_date IS NOT NULL AND NOT negative) AS max_hours
FROM h GROUP BY region
