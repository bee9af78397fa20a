SELECT instance, make_timestamp(epoch_us(scraped_at)) AS scraped_at, generate_subscripts(lines, 1)::INT AS line_no,
  trim(unnest(lines), E' \t\r') AS line
FROM (SELECT DISTINCT instance, scraped_at, string_split(body, chr(10)) AS lines FROM metric_scrapes)
