WITH pairs AS (
    SELECT measure, value, aqi,
           count(*) OVER (PARTITION BY measure ORDER BY value) AS at_or_below,
           count(*) OVER (PARTITION BY measure) AS n_pairs
    FROM $_paired_values
), cuts AS (
    SELECT measure, bin_no, min(value) AS upper_cut,
           lag(min(value)) OVER (PARTITION BY measure ORDER BY bin_no) AS lower_cut
    FROM (SELECT *, unnest(range(1, 33))::INT AS bin_no FROM pairs)
    WHERE 32 * at_or_below >= bin_no * n_pairs
    GROUP BY measure, bin_no
)
SELECT c.measure, bin_no, upper_cut, count(aqi) AS n, avg(aqi) AS mean_aqi
FROM cuts c
LEFT JOIN pairs p
  ON p.measure = c.measure AND value <= upper_cut AND value > coalesce(lower_cut, -3000000000)
GROUP BY ALL
