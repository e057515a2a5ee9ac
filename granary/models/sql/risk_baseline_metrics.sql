-- The area under the curve comes from the rank-sum identity, and the average precision from each positive row's own.
WITH scored AS (
    SELECT label,
           unnest(['sanitation', 'water']) AS screen,
           (100 - unnest([sanitation_basic_pct, water_basic_pct])) / 100 AS score
    FROM risk_features
    WHERE split = 'test'
), ranked AS (
    SELECT *,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(label) OVER (PARTITION BY screen ORDER BY score DESC) AS precision_here
    FROM scored
    WHERE score IS NOT NULL
    WINDOW rising AS (PARTITION BY screen ORDER BY score)
), counted AS (
    SELECT screen,
           count(*) AS n,
           (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / sum(1 - label) AS roc_auc,
           avg(precision_here) FILTER (label = 1) AS average_precision,
           count(*) FILTER (label = 1 AND score >= 0.5) AS tp,
           count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
           count(*) FILTER (label = 1 AND score < 0.5) AS fn,
           count(*) FILTER (label = 0 AND score < 0.5) AS tn
    FROM ranked
    GROUP BY screen
    HAVING min(label) < max(label)
)
SELECT screen, n, roc_auc, average_precision,
       2 * tp / (2 * tp + fp + fn) AS f1,
       (tp / (tp + fn) + tn / (tn + fp)) / 2 AS balanced_accuracy,
       tp, fp, fn, tn
FROM counted
