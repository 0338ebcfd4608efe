-- with: party_votes
SELECT candidate, party, sum(votes_received)::BIGINT AS votes,
       row_number() OVER (ORDER BY sum(votes_received) DESC, candidate, party) AS position
FROM party_votes
WHERE election_type = $const
GROUP BY candidate, party
