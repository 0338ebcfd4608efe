-- with: area_party_votes
SELECT *, count(*) OVER (PARTITION BY election_type, district, subdistrict, votes) > 1 AS tied
FROM area_party_votes
QUALIFY row_number() OVER (PARTITION BY election_type, district, subdistrict ORDER BY votes DESC, party) = 1
