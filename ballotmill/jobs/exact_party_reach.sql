-- with: party_votes
SELECT election_type, pid, sum(votes_received)::BIGINT AS votes, count(DISTINCT lid) AS units,
       count(DISTINCT (district, subdistrict)) FILTER (district IS NOT NULL AND subdistrict IS NOT NULL) AS places
FROM party_votes
WHERE votes_received > 0
GROUP BY ALL
