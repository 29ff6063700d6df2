-- Fifteen most important features per tree model.
WITH r AS (
    SELECT model, (row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature))::INTEGER AS rank, feature, importance
    FROM feature_importances
)
SELECT * FROM r WHERE rank <= 15
