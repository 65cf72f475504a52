-- Lanes ranked by their share of current parcels returned to sender.
WITH cur AS (
{{current_state}}
),
l AS (
    SELECT from_city, l2_name, count(*) AS parcels,
        count(*) FILTER (WHERE lower(trim(order_granular_status)) = 'returned to sender') AS returned
    FROM cur GROUP BY from_city, l2_name HAVING count(*) >= 20
)
SELECT *, returned / parcels AS return_rate,
    CAST(row_number() OVER (ORDER BY returned / parcels DESC, parcels DESC, from_city ASC NULLS FIRST,
        l2_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM l
