-- The month before, priced from its own parcels, thresholds and rate card.
WITH parcels AS (SELECT * FROM prior_parcels),
volume_tiers AS (SELECT * FROM prior_volume_tiers),
lane_rates AS (SELECT * FROM prior_lane_rates)
SELECT * FROM (
{{priced}}
)
