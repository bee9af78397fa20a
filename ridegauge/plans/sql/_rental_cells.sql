-- One row per raw row and numeric cell, with the cell's legal range.
SELECT row_no, instant, row_yr, column_name, value, low, high
FROM (
  SELECT row_number() OVER () AS row_no, instant, yr AS row_yr,
    COLUMNS(* EXCLUDE (instant, city_id, station_id, dteday))::DOUBLE
  FROM raw
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, instant, row_yr))))
JOIN {{ranges}} USING (column_name)
