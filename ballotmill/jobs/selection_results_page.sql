-- with: publish_results_overview
SELECT * EXCLUDE (scope, province) FROM publish_results_overview WHERE scope = 'all' AND province IS NULL
