-- Votes of both ballots with their location; district, subdistrict and unit are trimmed.
SELECT v.*, l.lid, l.location_type, l.province, l.area,
       trim(l.district, $white_space) AS district,
       trim(l.subdistrict, $white_space) AS subdistrict,
       trim(l.unit, $white_space) AS unit
FROM votes v JOIN locations l ON l.lid = v.location_key
WHERE election_type IN ($list, $const)
