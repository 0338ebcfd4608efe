-- with: unit_sums
SELECT location_key, election_type, votes, valid,
       if(valid IS NULL, ['no_stats'], []) || if(votes IS NULL, ['no_votes'], [])
           || if(votes <> valid, ['votes_differ'], []) || if(counted <> turnout, ['ballots_differ'], [])
           || if(turnout > eligible, ['over_turnout'], []) || if(negative_votes OR negative_stats, ['negative'], [])
           AS problems
FROM unit_sums
WHERE len(problems) > 0
