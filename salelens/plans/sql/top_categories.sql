-- The 20 most frequent weapon types.
-- uses: value_counts
SELECT rank, try_cast(level AS INT) AS def_index, n FROM value_counts WHERE feature = 'def_index'
