SELECT location_key, election_type, source_file,
       min(source_file) OVER (PARTITION BY location_key, election_type, content) AS kept_file, vote_rows, excess_votes
FROM (
    SELECT location_key, election_type, source_file, count(*) AS vote_rows, sum(votes_received)::BIGINT AS excess_votes,
           list_sort(list((candidate_key, party_key, votes_received))) AS content
    FROM votes
    WHERE location_key IS NOT NULL AND source_file IS NOT NULL
    GROUP BY ALL
)
QUALIFY source_file <> kept_file
