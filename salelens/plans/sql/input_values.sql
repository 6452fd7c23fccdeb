-- The design matrix with one value per row.
-- uses: design_matrix
UNPIVOT design_matrix ON COLUMNS(* EXCLUDE (market_hash_name, paint_index, id)) INTO NAME feature VALUE value
