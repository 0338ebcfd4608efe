WITH passing AS (
    SELECT 'everything' AS filter_name, lid FROM locations
    UNION ALL SELECT 'domestic', lid FROM locations WHERE location_type = $domestic AND election_year = '2566'
    UNION ALL SELECT 'some_areas', lid FROM locations WHERE location_type = $domestic AND area IN ('1', '2', '10')
    UNION ALL SELECT 'some_sets', lid FROM locations WHERE location_type = $outside AND unit IN ('1', '2')
    UNION ALL SELECT 'other_year', lid FROM locations WHERE election_year = '2500'
), selections AS (
    SELECT filter_name, unnest([$list, $const]) AS election_type
    FROM (SELECT unnest(['everything', 'domestic', 'some_areas', 'some_sets', 'other_year']) AS filter_name)
)
SELECT filter_name, election_type, count(stat_id) AS stats_rows,
       coalesce(sum(total_voters), 0)::BIGINT AS eligible,
       coalesce(sum(voters_turnout), 0)::BIGINT AS turnout,
       coalesce(sum(valid_ballots), 0)::BIGINT AS valid,
       coalesce(sum(invalid_ballots), 0)::BIGINT AS invalid,
       coalesce(sum(blank_ballots), 0)::BIGINT AS blank
FROM selections
LEFT JOIN (SELECT * FROM passing JOIN ballot_stats ON lid = location_key) USING (filter_name, election_type)
GROUP BY ALL
