-- with: located_votes, located_facts
WITH runners AS (
    SELECT province, area, c.cid, c.name AS candidate, p.name AS party, sum(votes_received)::BIGINT AS votes
    FROM located_votes v JOIN candidates c ON c.cid = v.candidate_key LEFT JOIN parties p ON p.pid = c.party_number
    WHERE election_type = $const
    GROUP BY ALL
), leaders AS (
    SELECT *, votes - lead(votes) OVER race AS margin
    FROM runners
    WINDOW race AS (PARTITION BY province, area ORDER BY votes DESC, candidate, cid)
    QUALIFY row_number() OVER race = 1
), balances AS (
    SELECT province, area, (sum(votes) - sum(valid))::BIGINT AS discrepancy
    FROM located_facts
    WHERE election_type = $const
    GROUP BY ALL
)
SELECT leaders.*, discrepancy, coalesce(margin <= abs(discrepancy), false) AS in_doubt
FROM leaders JOIN balances USING (province, area)
