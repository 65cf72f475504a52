-- Credit or debit of parcels whose status or weight was corrected after the month was billed.
WITH priced AS (
{{priced}}
),
cur AS (
{{current_state}}
),
applied AS (
{{apply_status_corrections}}
),
copies AS (
    SELECT c.tracking_id, count(*) AS n FROM parcels p JOIN cur c ON p.tracking_id = c.tracking_id AND p.last_calculated_date IS NOT DISTINCT FROM c.last_calculated_date
        AND p.extract_file = c.extract_file AND p.order_granular_status IS NOT DISTINCT FROM c.order_granular_status
        AND p.billing_weight IS NOT DISTINCT FROM c.billing_weight AND p.from_city IS NOT DISTINCT FROM c.from_city
        AND p.l2_name IS NOT DISTINCT FROM c.l2_name AND p.legacy_shipper_id = c.legacy_shipper_id
    GROUP BY c.tracking_id
),
billed AS (
    SELECT p.*, k.n AS copies FROM priced p JOIN copies k ON p.tracking_id = k.tracking_id
    JOIN cur c ON p.tracking_id = c.tracking_id AND p.last_calculated_date IS NOT DISTINCT FROM c.last_calculated_date
        AND p.extract_file = c.extract_file AND p.order_granular_status IS NOT DISTINCT FROM c.order_granular_status
        AND p.billing_weight IS NOT DISTINCT FROM c.billing_weight AND p.from_city IS NOT DISTINCT FROM c.from_city
        AND p.l2_name IS NOT DISTINCT FROM c.l2_name AND p.legacy_shipper_id = c.legacy_shipper_id
),
top AS (SELECT CAST(trunc(max(billing_weight)) AS BIGINT) AS n FROM parcels),
anew AS (
    SELECT b.*, a.order_granular_status AS status, CAST(b.rate * CASE
            WHEN top.n >= 1 AND a.billing_weight <= top.n + 0.3 THEN greatest(1, ceil(a.billing_weight - 0.3))
            ELSE a.billing_weight END AS DECIMAL(38,6)) AS charge
    FROM billed b JOIN applied a ON b.tracking_id = a.tracking_id AND a.source = 'correction', top
),
sums AS (
    SELECT tracking_id, legacy_shipper_id, CAST(sum(coalesce(return_charge, base_charge, 0)) / any_value(copies) AS DECIMAL(38,6)) AS billed_amount,
        CAST(sum(coalesce(CASE WHEN status = 'Returned to Sender' AND intra_island = 'No' THEN charge * 1.25 ELSE charge END, 0))
            / any_value(copies) AS DECIMAL(38,6)) AS corrected_amount
    FROM anew GROUP BY tracking_id, legacy_shipper_id
)
SELECT *, CAST(corrected_amount - billed_amount AS DECIMAL(38,6)) AS adjustment FROM sums WHERE corrected_amount <> billed_amount
