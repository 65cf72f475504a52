-- The strict export's decision: written only with no duplicate lookup key and no unpriced line.
WITH priced AS (
{{priced}}
),
dups AS (
{{validate_lookup_keys}}
),
counts AS (
    SELECT (SELECT count(*) FROM dups) AS duplicate_keys,
        (SELECT count(*) FROM priced WHERE reject_reason IS NOT NULL) AS rejected_lines
)
SELECT CASE WHEN duplicate_keys = 0 AND rejected_lines = 0 THEN 'written' ELSE 'refused' END AS outcome,
    duplicate_keys, rejected_lines
FROM counts
