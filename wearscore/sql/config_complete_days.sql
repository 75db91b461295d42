-- uses: config_features
-- Days whose configured features are all present, per chosen configuration.
SELECT * FROM config_features
WHERE list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
