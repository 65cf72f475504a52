-- The ten destination cities with most lines in each region.
WITH regioned AS (
{{regioned}}
),
c AS (SELECT region, l2_name, count(*) AS lines FROM regioned WHERE region IS NOT NULL GROUP BY region, l2_name),
r AS (
    SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY lines DESC, l2_name ASC NULLS FIRST) AS INTEGER)
        AS rank, l2_name, lines, lines / sum(lines) OVER (PARTITION BY region) AS share
    FROM c
)
SELECT * FROM r WHERE rank <= 10
