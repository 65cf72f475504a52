-- Each shipper's re-priced monthly bill.
WITH priced AS (
{{priced}}
),
names AS (
    SELECT legacy_shipper_id, shipper_name, count(*) AS n FROM priced GROUP BY legacy_shipper_id, shipper_name
),
best AS (
    SELECT legacy_shipper_id, shipper_name FROM (
        SELECT *, row_number() OVER (PARTITION BY legacy_shipper_id ORDER BY n DESC, shipper_name ASC NULLS LAST) AS r
        FROM names
    ) WHERE r = 1
)
SELECT p.legacy_shipper_id, any_value(b.shipper_name) AS shipper_name, count(*) AS lines,
    count(base_charge) AS billed_lines,
    CAST(coalesce(sum(base_charge), 0) AS DECIMAL(38,6)) AS base_charge,
    CAST(coalesce(sum(return_charge), 0) AS DECIMAL(38,6)) AS return_charge,
    CAST(coalesce(sum(coalesce(return_charge, base_charge, 0)), 0) AS DECIMAL(38,6)) AS amount_due,
    count(reject_reason) AS rejected
FROM priced p JOIN best b ON p.legacy_shipper_id IS NOT DISTINCT FROM b.legacy_shipper_id
GROUP BY p.legacy_shipper_id
