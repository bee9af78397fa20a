-- The histograms of points(grp, bins, x).
WITH spans AS (
  SELECT grp, bins, count(*) AS total, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
    max(x) + if(min(x) = max(x), 0.5, 0) AS high
  FROM points GROUP BY ALL
), filled AS (
  SELECT grp, least(floor((bins * (x - low)) / (high - low)), bins - 1)::INT AS bin, count(*) AS n
  FROM points JOIN spans USING (grp, bins) GROUP BY ALL
)
SELECT grp, bin, low + bin * (high - low) / bins AS lower_edge, low + (bin + 1) * (high - low) / bins AS upper_edge,
  coalesce(n, 0) AS n, coalesce(n, 0) / total / ((high - low) / bins) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans) LEFT JOIN filled USING (grp, bin)
