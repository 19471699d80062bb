-- Each stored surrogate's error against its forest.
-- uses: payment_scores
SELECT model_version, count(*) AS n_rows, avg(abs(prediction - outlier_score)) AS mae,
    max(abs(prediction - outlier_score)) AS max_error, avg(prediction - outlier_score) AS bias,
    nullif(corr(prediction, outlier_score), 'NaN') AS correlation
FROM payment_scores
GROUP BY model_version
