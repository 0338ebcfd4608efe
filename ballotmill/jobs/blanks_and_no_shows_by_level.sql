-- with: located_stats
WITH labelled AS (
    SELECT *, unnest(['area', 'district', 'subdistrict', 'unit']) AS level_name,
           unnest([trim(area, $white_space), district, subdistrict, unit]) AS label
    FROM located_stats
), sums AS (
    SELECT election_type, level_name, label, sum(blank_ballots)::BIGINT AS blanks,
           (sum(total_voters) - sum(voters_turnout))::BIGINT AS no_shows
    FROM labelled
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY election_type, level_name ORDER BY blanks DESC, label) AS blank_position,
       row_number() OVER (PARTITION BY election_type, level_name ORDER BY no_shows DESC, label) AS no_show_position
FROM sums
