SELECT instance, scraped_at, line_no, part.metric, part.labels, try_cast(part.number AS DOUBLE) AS value
FROM (
  SELECT *, regexp_extract(line, '^([\w:]+)(\{.*\})? ([-+.\deE]+)$', ['metric', 'labels', 'number']) AS part
  FROM {{page_lines}}
) WHERE isfinite(value)
