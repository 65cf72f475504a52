-- Parcels with their volume region from the distinct region pairs (null city matching null city).
SELECT p.*, r.region_group AS region
FROM parcels p
LEFT JOIN (SELECT DISTINCT l2_name, region_group FROM area_regions) r ON p.l2_name IS NOT DISTINCT FROM r.l2_name
