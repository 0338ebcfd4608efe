-- Ballot counts of both ballots with their location; district, subdistrict and unit are trimmed.
SELECT s.*, l.lid, l.location_type, l.province, l.area, l.unit AS stored_unit,
       trim(l.district, $white_space) AS district,
       trim(l.subdistrict, $white_space) AS subdistrict,
       trim(l.unit, $white_space) AS unit
FROM ballot_stats s JOIN locations l ON l.lid = s.location_key
WHERE election_type IN ($list, $const)
