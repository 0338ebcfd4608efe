WITH facts AS (
    SELECT 'votes' AS table_name, source_file, location_key FROM votes
    UNION ALL
    SELECT 'ballot_stats', source_file, location_key FROM ballot_stats
), offences AS (
    SELECT table_name, 'no_source' AS problem, source_file FROM facts WHERE source_file IS NULL
    UNION ALL
    SELECT table_name, 'not_in_ledger', source_file
    FROM facts ANTI JOIN processed_files ON filename = source_file WHERE source_file IS NOT NULL
    UNION ALL
    SELECT table_name, 'no_location', source_file FROM facts ANTI JOIN locations ON lid = location_key
    UNION ALL
    SELECT 'votes', 'bad_keys', source_file FROM votes WHERE (candidate_key IS NULL) = (party_key IS NULL)
    UNION ALL
    SELECT 'votes', 'unknown_party', source_file
    FROM votes ANTI JOIN parties ON pid = party_key WHERE party_key IS NOT NULL
    UNION ALL
    SELECT 'votes', 'unknown_candidate', source_file
    FROM votes ANTI JOIN candidates ON cid = candidate_key WHERE candidate_key IS NOT NULL
    UNION ALL
    SELECT 'votes', 'partyless_candidate', source_file
    FROM votes JOIN candidates ON cid = candidate_key ANTI JOIN parties ON pid = party_number
    UNION ALL
    SELECT 'processed_files', 'no_facts', filename FROM processed_files ANTI JOIN facts ON filename = source_file
)
SELECT *, count(*) AS bad_rows FROM offences GROUP BY ALL
