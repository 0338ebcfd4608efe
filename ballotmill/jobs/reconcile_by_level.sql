-- with: located_facts
WITH labelled AS (
    SELECT *, unnest(['district', 'subdistrict', 'unit']) AS level_name, unnest([district, subdistrict, unit]) AS label
    FROM located_facts
)
SELECT *, votes - valid AS diff, if(valid > 0, round_even(votes * 10000 / valid, 0) / 100, NULL) AS match_pct
FROM (
    SELECT election_type, level_name, label, sum(votes)::BIGINT AS votes, sum(valid)::BIGINT AS valid
    FROM labelled
    GROUP BY ALL
)
