-- with: ballot_supply, trimmed_sheet
SELECT election_type, district, subdistrict, lat, lon, diff,
       sqrt(abs_diff / greatest(max(abs_diff) OVER (PARTITION BY election_type), 1)) AS gap
FROM ballot_supply JOIN trimmed_sheet USING (district, subdistrict)
WHERE is_point
