-- Distinct pairs of old and new postcode with a positive weight.
SELECT old_postcode, new_postcode, max(weight) AS weight
FROM postcode_crosswalk
WHERE new_postcode IS NOT NULL AND isfinite(weight) AND weight > 0
GROUP BY ALL
