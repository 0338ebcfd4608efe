-- with: party_votes
SELECT province, election_type,
       row_number() OVER (
           PARTITION BY province, election_type ORDER BY sum(votes_received) DESC, candidate, party
       )::INT AS position,
       candidate, party, sum(votes_received)::BIGINT AS votes
FROM party_votes
GROUP BY province, election_type, candidate, party
QUALIFY position <= 10
