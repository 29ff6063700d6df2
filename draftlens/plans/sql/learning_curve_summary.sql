-- Mean and spread of learning-curve accuracies.
WITH s AS (
    SELECT model, train_size, avg(train_accuracy) AS train_mean, stddev_pop(train_accuracy) AS train_std,
           avg(valid_accuracy) AS valid_mean, stddev_pop(valid_accuracy) AS valid_std
    FROM curve_scores GROUP BY model, train_size
)
SELECT model, train_size, train_mean, train_std, train_mean - train_std AS train_low, train_mean + train_std AS train_high,
       valid_mean, valid_std, valid_mean - valid_std AS valid_low, valid_mean + valid_std AS valid_high
FROM s
