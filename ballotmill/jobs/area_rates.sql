-- with: located_stats
SELECT *,
       if(eligible > 0, round_even(turnout * 10000 / eligible, 0) / 100, 0) AS turnout_pct,
       if(turnout > 0, round_even(valid * 10000 / turnout, 0) / 100, 0) AS valid_pct,
       if(turnout > 0, round_even(invalid * 10000 / turnout, 0) / 100, 0) AS invalid_pct,
       if(turnout > 0, round_even(blank * 10000 / turnout, 0) / 100, 0) AS blank_pct
FROM (
    SELECT election_type, district, subdistrict,
           sum(total_voters)::BIGINT AS eligible, sum(voters_turnout)::BIGINT AS turnout,
           sum(valid_ballots)::BIGINT AS valid, sum(invalid_ballots)::BIGINT AS invalid,
           sum(blank_ballots)::BIGINT AS blank
    FROM located_stats
    WHERE district IS NOT NULL AND subdistrict IS NOT NULL
    GROUP BY ALL
)
