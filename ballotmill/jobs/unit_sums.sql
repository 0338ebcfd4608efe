-- Both facts summed per location_key and ballot.
SELECT *
FROM (
    SELECT location_key, election_type, sum(votes_received)::BIGINT AS votes, min(votes_received) < 0 AS negative_votes
    FROM votes
    GROUP BY ALL
) FULL JOIN (
    SELECT location_key, election_type, sum(valid_ballots)::BIGINT AS valid,
           sum(total_voters) AS eligible, sum(voters_turnout) AS turnout,
           sum(valid_ballots) + sum(invalid_ballots) + sum(blank_ballots) AS counted,
           min(least(total_voters, voters_turnout, valid_ballots,
                     invalid_ballots, blank_ballots, remaining_ballots)) < 0
               AS negative_stats
    FROM ballot_stats
    GROUP BY ALL
) USING (location_key, election_type)
WHERE location_key IS NOT NULL AND election_type IN ($list, $const)
