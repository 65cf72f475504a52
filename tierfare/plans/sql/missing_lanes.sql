-- Origin-destination pairs the rate card lacks, ranked by the lines they leave unpriced.
WITH pairs AS (SELECT from_city, l2_name, count(*) AS parcel_lines FROM parcels GROUP BY from_city, l2_name),
missing AS (
    SELECT * FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM lane_rates l WHERE l.ori_l2_name = p.from_city AND l.dest_l2_name = p.l2_name)
)
SELECT *, CAST(row_number() OVER (ORDER BY parcel_lines DESC, from_city ASC NULLS FIRST, l2_name ASC NULLS FIRST)
    AS INTEGER) AS rank
FROM missing
