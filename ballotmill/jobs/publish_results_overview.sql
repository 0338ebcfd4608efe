-- with: located_stats, party_votes
WITH selections AS (
    SELECT *, unnest([$list, $const]) AS election_type
    FROM (
        SELECT unnest(['all', $domestic, $outside]) AS scope, province
        FROM (SELECT province FROM locations UNION SELECT NULL)
    )
), facts AS (
    SELECT * FROM located_stats
    UNION ALL BY NAME
    SELECT election_type, location_type, province, sum(votes_received) AS votes FROM party_votes GROUP BY ALL
), sums AS (
    SELECT s.*,
           coalesce(sum(total_voters), 0)::BIGINT AS eligible,
           coalesce(sum(voters_turnout), 0)::BIGINT AS turnout,
           coalesce(sum(valid_ballots), 0)::BIGINT AS valid,
           coalesce(sum(invalid_ballots), 0)::BIGINT AS invalid,
           coalesce(sum(blank_ballots), 0)::BIGINT AS blank,
           coalesce(sum(votes), 0)::BIGINT AS ranked_votes
    FROM selections s LEFT JOIN facts f
        ON f.election_type = s.election_type
        AND s.scope IN ('all', f.location_type)
        AND (s.province IS NULL OR s.province = f.province)
    GROUP BY ALL
)
SELECT * EXCLUDE (ranked_votes),
       if(eligible > 0, round_even(turnout * 10000 / eligible, 0) / 100, 0) AS turnout_pct,
       if(turnout > 0, round_even(valid * 10000 / turnout, 0) / 100, 0) AS valid_pct,
       if(turnout > 0, round_even(invalid * 10000 / turnout, 0) / 100, 0) AS invalid_pct,
       if(turnout > 0, round_even(blank * 10000 / turnout, 0) / 100, 0) AS blank_pct,
       if(turnout > 0, round_even((valid + invalid + blank) * 10000 / turnout, 0) / 100, 0) AS recheck_pct,
       ranked_votes,
       ranked_votes - valid AS diff,
       if(valid > 0, round_even(ranked_votes * 10000 / valid, 0) / 100, NULL) AS match_pct
FROM sums
