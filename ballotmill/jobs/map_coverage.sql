-- with: area_party_votes, area_rates, trimmed_sheet
WITH mapped AS (
    SELECT election_type, 'winner' AS map_kind, district, subdistrict, count(*) AS grouped
    FROM area_party_votes
    GROUP BY ALL
    UNION ALL
    SELECT election_type, 'ballots', district, subdistrict, 1 FROM area_rates
), matched AS (
    SELECT mapped.*, count(is_point) AS sheet_rows, count(*) FILTER (is_point) AS points
    FROM mapped LEFT JOIN trimmed_sheet USING (district, subdistrict)
    GROUP BY ALL
), maps AS (
    SELECT *, unnest(['winner', 'ballots']) AS map_kind FROM (SELECT unnest([$list, $const]) AS election_type)
)
SELECT election_type, map_kind, coalesce(sum(grouped), 0)::BIGINT AS grouped_rows, count(grouped) AS places,
       coalesce(sum(sheet_rows), 0)::BIGINT AS matched_rows, coalesce(sum(points), 0)::BIGINT AS final_rows,
       count(*) FILTER (points = 0) AS lost_places
FROM maps LEFT JOIN matched USING (election_type, map_kind)
GROUP BY ALL
