-- with: party_votes
SELECT scope, party, sum(votes_received)::BIGINT AS votes,
       row_number() OVER (PARTITION BY scope ORDER BY sum(votes_received) DESC, party)::INT AS position
FROM party_votes JOIN (VALUES ('all'), ($domestic), ($outside)) scopes(scope) ON scope IN ('all', location_type)
WHERE election_type = $list
GROUP BY scope, party
