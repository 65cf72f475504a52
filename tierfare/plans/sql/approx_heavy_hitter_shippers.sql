-- Shippers holding at least one percent of all parcel lines, with their exact line count.
SELECT legacy_shipper_id, count(*) AS lines_estimate
FROM parcels GROUP BY legacy_shipper_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM parcels)
