-- The streamed feature table ends up as the one built in a batch.
-- uses: build_features
SELECT * FROM build_features
