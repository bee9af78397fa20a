WITH points AS (
  SELECT unnest(['cnt', 'log1p']) AS grp, 50 AS bins, unnest([cnt, ln(1 + cnt)]) AS x FROM {{clean_rentals}}
)
SELECT grp AS scale, bin, lower_edge, upper_edge, n FROM {{equal_bins}}
