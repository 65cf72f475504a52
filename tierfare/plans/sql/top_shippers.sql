-- The twenty shippers with most parcel lines.
WITH priced AS (
{{priced}}
),
counts AS (
    SELECT legacy_shipper_id, count(*) AS lines FROM parcels GROUP BY legacy_shipper_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY lines DESC, legacy_shipper_id ASC NULLS FIRST) AS INTEGER) AS rank
    FROM counts
),
charges AS (
    SELECT legacy_shipper_id, sum(base_charge) AS base_charge FROM priced GROUP BY legacy_shipper_id
)
SELECT r.rank, r.legacy_shipper_id, r.lines, r.lines / (SELECT count(*) FROM parcels) AS share,
    CAST(coalesce(c.base_charge, 0) AS DECIMAL(38,6)) AS base_charge
FROM ranked r LEFT JOIN charges c ON r.legacy_shipper_id IS NOT DISTINCT FROM c.legacy_shipper_id
WHERE r.rank <= 20
