-- with: located_stats
SELECT *, prepared - eligible AS diff, abs(diff) AS abs_diff,
       format('{} {:,}', CASE WHEN diff > 0 THEN 'เกิน' WHEN diff < 0 THEN 'ขาด' ELSE 'พอดี' END, abs_diff)
           AS outcome_text
FROM (
    SELECT election_type, district, subdistrict, sum(total_voters)::BIGINT AS eligible,
           (sum(voters_turnout) + sum(remaining_ballots))::BIGINT AS prepared
    FROM located_stats
    WHERE district IS NOT NULL AND subdistrict IS NOT NULL
    GROUP BY ALL
)
