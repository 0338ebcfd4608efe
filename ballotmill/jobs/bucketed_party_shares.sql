-- with: party_votes, located_stats
SELECT *, if(valid > 0, round_even(votes::HUGEINT * 10000 / valid, 0) / 100, NULL) AS share_pct
FROM (SELECT province, area, election_type, party, sum(votes_received)::BIGINT AS votes FROM party_votes GROUP BY ALL)
LEFT JOIN (SELECT province, area, election_type, sum(valid_ballots)::BIGINT AS valid FROM located_stats GROUP BY ALL)
USING (province, area, election_type)
