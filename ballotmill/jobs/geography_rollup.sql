-- with: located_facts
SELECT election_type, (4 - bit_count(grouping(province, area, district, subdistrict)))::INT AS depth,
       province, area, district, subdistrict, count(DISTINCT lid) AS units,
       sum(eligible)::BIGINT AS eligible, sum(turnout)::BIGINT AS turnout,
       sum(valid)::BIGINT AS valid, sum(votes)::BIGINT AS votes
FROM (SELECT * REPLACE (trim(province, $white_space) AS province, trim(area, $white_space) AS area) FROM located_facts)
GROUP BY election_type, ROLLUP (province, area, district, subdistrict)
