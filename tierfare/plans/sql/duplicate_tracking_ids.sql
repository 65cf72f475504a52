-- Tracking ids on two or more extract lines.
SELECT tracking_id, count(*) AS lines, count(DISTINCT extract_file) AS files,
    count(DISTINCT last_calculated_date) AS calculations,
    coalesce(list_sort(list_distinct(list(order_granular_status) FILTER (WHERE order_granular_status IS NOT NULL))),
        []) AS statuses
FROM parcels WHERE tracking_id IS NOT NULL GROUP BY tracking_id HAVING count(*) >= 2
