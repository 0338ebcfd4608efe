-- with: party_votes
SELECT election_type, district, subdistrict, trim(party, $white_space) AS party, sum(votes_received)::BIGINT AS votes
FROM party_votes
WHERE district IS NOT NULL AND subdistrict IS NOT NULL
GROUP BY ALL
