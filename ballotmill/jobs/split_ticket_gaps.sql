-- with: party_votes
WITH sums AS (
    SELECT province, area, pid,
           sum(votes_received) FILTER (election_type = $const)::BIGINT AS const_votes,
           coalesce(sum(votes_received) FILTER (election_type = $list), 0)::BIGINT AS list_votes
    FROM party_votes
    GROUP BY ALL
), wholes AS (
    SELECT province, area, sum(const_votes) AS all_const, sum(list_votes) AS all_list FROM sums GROUP BY ALL
)
SELECT sums.*,
       CASE WHEN all_const > 0 THEN const_votes / all_const END AS const_share,
       CASE WHEN all_list > 0 THEN list_votes / all_list END AS list_share,
       const_votes - list_votes AS vote_gap
FROM sums JOIN wholes USING (province, area)
WHERE const_votes IS NOT NULL
