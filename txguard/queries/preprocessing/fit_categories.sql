-- Each categorical feature's vocabulary and slots.
-- uses: category_values
SELECT *, (count(*) FILTER (NOT infrequent) OVER (
    PARTITION BY feature ORDER BY infrequent, category ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
))::INTEGER AS slot_no
FROM (
    SELECT feature, category, feature_no, count(*) AS n_rows, n_rows < 10 AS infrequent
    FROM category_values
    GROUP BY feature, category, feature_no
)
