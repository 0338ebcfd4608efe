-- with: area_winners, trimmed_sheet
WITH RECURSIVE placed AS (
    SELECT district, subdistrict, party, votes, radians(lat) AS lat, radians(lon) AS lon,
           dense_rank() OVER (ORDER BY district, subdistrict) AS id
    FROM area_winners JOIN trimmed_sheet s USING (district, subdistrict)
    WHERE election_type = $list AND is_point AND abs(s.lat) <= 90 AND abs(s.lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY district, subdistrict ORDER BY s.lat, s.lon) = 1
), neighbours AS (
    SELECT a.id AS here, b.id AS there
    FROM placed a JOIN placed b USING (party)
    WHERE sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2 <= sin(3 / 6371) ^ 2
), reached(id, member) AS (
    SELECT id, id FROM placed
    UNION
    SELECT id, there FROM reached JOIN neighbours ON here = member
)
SELECT p.district, p.subdistrict, p.party,
       arg_min(m.district, m.id) AS region_district, arg_min(m.subdistrict, m.id) AS region_subdistrict,
       count(*) AS region_places, sum(m.votes)::BIGINT AS region_votes
FROM placed p JOIN reached USING (id) JOIN placed m ON m.id = member
GROUP BY ALL
