-- The tier report as written to its file, with each row's place in the file.
WITH report AS (
{{tier_report}}
)
SELECT row_number() OVER (ORDER BY region) AS position, region, volume, tier_1, tier_2, tier_3, tier_4, tier_5,
    tier, thresholds_missing
FROM report
