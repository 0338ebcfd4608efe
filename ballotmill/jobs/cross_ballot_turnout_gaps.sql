-- with: located_stats
SELECT province, area, count(*) AS paired_units, count(*) FILTER (gap <> 0) AS uneven_units,
       sum(gap)::BIGINT AS net_gap, sum(abs(gap))::BIGINT AS gross_gap,
       first(lid ORDER BY abs(gap) DESC, lid) FILTER (gap <> 0) AS worst_lid,
       first(gap ORDER BY abs(gap) DESC, lid) FILTER (gap <> 0)::BIGINT AS worst_gap
FROM (
    SELECT province, area, lid, sum(if(election_type = $const, 1, -1) * voters_turnout::BIGINT) AS gap
    FROM located_stats
    GROUP BY ALL
    HAVING count(DISTINCT election_type) = 2
)
GROUP BY ALL
