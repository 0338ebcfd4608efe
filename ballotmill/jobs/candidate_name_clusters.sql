-- DuckDB's levenshtein counts bytes, so a single edit is spelled out here by position.
WITH RECURSIVE people AS (
    SELECT cid, name, candidate_number, translate(name, $white_space, '') AS spelling,
           (SELECT coalesce(sum(votes_received), 0)::BIGINT
            FROM votes WHERE candidate_key = cid AND election_type = $const)
               AS own_votes
    FROM candidates
), one_way AS (
    SELECT a.cid AS here, b.cid AS there
    FROM people a JOIN people b USING (candidate_number)
    WHERE a.spelling = b.spelling OR length(a.spelling) - length(b.spelling) IN (0, 1) AND list_bool_or([
        left(a.spelling, i) = left(b.spelling, i)
            AND right(a.spelling, length(a.spelling) - i - 1) = right(b.spelling, length(a.spelling) - i - 1)
        FOR i IN range(length(a.spelling))
    ])
), links AS (
    SELECT here, there FROM one_way UNION SELECT there, here FROM one_way
), reached(cid, member) AS (
    SELECT cid, cid FROM people
    UNION
    SELECT cid, there FROM reached JOIN links ON here = member
)
SELECT p.cid, min(m.cid) AS cluster_cid, count(*) AS cluster_size,
       p.own_votes, sum(m.own_votes)::BIGINT AS cluster_votes,
       first(m.name ORDER BY m.own_votes DESC, m.cid) AS main_name
FROM people p JOIN reached USING (cid) JOIN people m ON m.cid = member
GROUP BY p.cid, p.own_votes
