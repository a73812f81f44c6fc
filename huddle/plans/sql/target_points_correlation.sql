-- uses: points_vs_target_share
-- Per season, Pearson correlation of season targets and season points.
SELECT season, count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(targets) = 0 OR stddev_samp(total_points) = 0
            THEN NULL
            ELSE covar_samp(targets, total_points)
                 / (stddev_samp(targets) * stddev_samp(total_points)) END AS pearson
FROM points_vs_target_share
WHERE targets IS NOT NULL AND total_points IS NOT NULL
GROUP BY season
