-- with: area_winners, area_rates, ballot_supply, trimmed_sheet
WITH layers AS (
    SELECT election_type, district, subdistrict, 'winner' AS layer, party, votes::DOUBLE AS amount FROM area_winners
    UNION ALL
    SELECT election_type, district, subdistrict, unnest(['turnout', 'valid', 'invalid', 'blank']), NULL,
           unnest([turnout_pct, valid_pct, invalid_pct, blank_pct])
    FROM area_rates
    UNION ALL
    SELECT election_type, district, subdistrict, 'supply', NULL, diff FROM ballot_supply
)
SELECT election_type, layer, district, subdistrict, lat, lon, party, amount
FROM layers JOIN trimmed_sheet USING (district, subdistrict)
WHERE is_point
