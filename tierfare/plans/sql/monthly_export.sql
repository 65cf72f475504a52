-- Rated rows per export bucket, every bucket listed, and the total, as the monthly export writes them.
WITH priced AS (
{{priced}}
),
buckets(bucket) AS (
    VALUES ('Capital_Metro'), ('West_Ridge'), ('Central_Basin'), ('East_Delta'), ('Lotus_Isle'), ('Amber_Coast'),
        ('Teak_Frontier'), ('Orchid_Bay'), ('Spice_Chain'), ('Reef_Arc'), ('Highland_Reach'),
        ('blank'), ('unlisted'), ('rejected')
)
SELECT b.bucket, count(p.bucket) AS rows FROM buckets b LEFT JOIN priced p ON p.bucket = b.bucket GROUP BY b.bucket
UNION ALL
SELECT 'total', count(*) FROM priced
