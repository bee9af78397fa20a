"""Tests that very large text inputs are parsed without truncation. The padding is synthetic."""

from ridegauge.plans.deliveries import coerce_rental_files
from ridegauge.plans.scrapes import parse_scrape_samples
from tests.odd_rows import CSV_HEADER, make_csv_line, make_delivery, page
from tests.support import records, make_scrape


def test_large_csv_file_is_fully_parsed(spark, tables):
    long_field = '"' + 'a ""b"",\n' * 100_000 + '"'
    lines = [
        f"remark,{CSV_HEADER}",
        f"{long_field},{make_csv_line(0)}",
        *(f",{make_csv_line(n, hr=n)}" for n in range(1, 20_001)),
    ]
    tables.add("rental_files", [make_delivery(1, "\n".join(lines))])
    summary_df = coerce_rental_files(spark, tables.dir).selectExpr(
        "count(*)", "max_by(hr, line_no)"
    )
    assert tuple(summary_df.first()) == (20_001, 20_000)


def test_large_metrics_page_is_fully_parsed(spark, tables):
    labels = (
        ",".join(f'label_{n:05}="x"' for n in range(20_000))
        + ',note="'
        + 'a\\"' * 100_000
        + '"'
    )
    tables.add(
        "metric_scrapes",
        [make_scrape("host:1", 0, "# comment\n" * 50_000 + f"wide{{{labels}}} 7")],
    )
    (sample,) = records(parse_scrape_samples(spark, tables.dir))
    assert (sample["line_no"], len(sample["labels"]), sample["value"]) == (
        50_001,
        20_001,
        7,
    )
    assert sample["labels"][-1] == "note=" + 'a"' * 100_000
