-- Rows and charges per export bucket, zeros included, and the total.
WITH priced AS (
{{priced}}
),
buckets(bucket) AS (
    VALUES ('Capital_Metro'), ('West_Ridge'), ('Central_Basin'), ('East_Delta'), ('Lotus_Isle'), ('Amber_Coast'),
        ('Teak_Frontier'), ('Orchid_Bay'), ('Spice_Chain'), ('Reef_Arc'), ('Highland_Reach'),
        ('blank'), ('unlisted'), ('rejected')
)
SELECT b.bucket, count(p.bucket) AS rows,
    CAST(sum(p.base_charge) AS DECIMAL(38,6)) AS billed,
    CAST(sum(p.return_charge) AS DECIMAL(38,6)) AS returns_billed
FROM buckets b LEFT JOIN priced p ON p.bucket = b.bucket
GROUP BY b.bucket
UNION ALL
SELECT 'total', count(*), CAST(sum(base_charge) AS DECIMAL(38,6)), CAST(sum(return_charge) AS DECIMAL(38,6))
FROM priced
