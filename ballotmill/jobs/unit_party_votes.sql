-- with: party_votes
SELECT lid, pid, sum(votes_received)::BIGINT AS votes
FROM party_votes
WHERE election_type = $list AND votes_received > 0
GROUP BY ALL
