-- with: party_votes
SELECT province, election_type, party, count(*) AS vote_rows, sum(votes_received)::BIGINT AS votes
FROM party_votes
GROUP BY ALL
