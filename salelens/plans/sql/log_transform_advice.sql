-- The log decision and the figures behind it.
-- uses: distribution_stats
SELECT ratio, scope, max_to_median, skew, use_log FROM distribution_stats
