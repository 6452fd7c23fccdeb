-- The covariance of each ordered pair of numeric features and targets.
-- uses: correlation_matrix
SELECT * EXCLUDE (r) FROM correlation_matrix
