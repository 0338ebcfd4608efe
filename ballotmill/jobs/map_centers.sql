-- with: located_stats, trimmed_sheet
SELECT province, election_type, count(*) AS points, avg(lat) AS lat, avg(lon) AS lon
FROM (SELECT DISTINCT province, election_type, district, subdistrict FROM located_stats)
JOIN trimmed_sheet USING (district, subdistrict)
WHERE is_point
GROUP BY ALL
