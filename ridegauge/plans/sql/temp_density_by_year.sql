WITH points AS (SELECT yr AS grp, 40 AS bins, temp AS x FROM {{clean_rentals}})
SELECT grp AS yr, bin, lower_edge, upper_edge, n, density FROM {{equal_bins}}
