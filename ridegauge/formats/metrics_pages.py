"""Parse samples from scraped Prometheus-style metrics pages, such as ``name{label="text"} 1.5``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridegauge.frames import with_columns_evaluated_once, project
from ridegauge.functions.literals import sql_string_list, quoted
from ridegauge.functions.numbers import DECIMAL_PATTERN, finite_or_null
from ridegauge.functions.text import full_match, trim_whitespace

_LABEL_NAME_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*+"
_LABEL_VALUE_PATTERN = r'(?:[^"\\]++|\\.)*+'
_LABEL_PATTERN = rf'{_LABEL_NAME_PATTERN}="{_LABEL_VALUE_PATTERN}"'
_SAMPLE_PATTERN = rf"[A-Za-z_:][A-Za-z0-9_:]*+(?:\{{(?:{_LABEL_PATTERN}(?:,|(?=\}})))*+\}})? ++(?:{DECIMAL_PATTERN}|NaN|[+-]Inf)"

METRIC_NAME_EXPR = "substring_index(substring_index(line, ' ', 1), '{', 1)"


def explode_scrape_lines(scrapes_df: DataFrame, prefilter: str = "true") -> DataFrame:
    """Return one row per trimmed, non-comment ``line``, with its 1-based ``line_no``.

    ``prefilter`` is a cheap predicate on the untrimmed ``raw`` line, applied before any other processing.
    """
    lines_df = scrapes_df.selectExpr(
        "instance", "scraped_at", r"posexplode(split(body, '\n')) AS (i, raw)"
    )
    trimmed_df = with_columns_evaluated_once(
        lines_df.filter(prefilter), line_no="i + 1", line=trim_whitespace("raw")
    )
    return trimmed_df.filter("NOT startswith(line, '#')").drop("i", "raw")


def parse_samples(scrapes_df: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Parse sample lines, optionally limited to the given ``metrics``; ``value`` is finite or null."""
    prefilter = " OR ".join(f"contains(raw, {quoted(name)})" for name in metrics)
    samples_df = project(
        explode_scrape_lines(scrapes_df, prefilter or "true").filter(
            full_match("line", _SAMPLE_PATTERN)
        ),
        "*",
        metric=METRIC_NAME_EXPR,
        value=finite_or_null("try_cast(substring_index(line, ' ', -1) AS double)"),
    )
    return (
        samples_df.filter(f"metric IN ({sql_string_list(metrics)})")
        if metrics
        else samples_df
    )


def parse_sample_labels() -> str:
    """Extract a sample's labels as unescaped ``<label>=<value>`` strings, in their original order."""
    unquoted = (
        """concat(substring_index(pair, '"', 1), substr(pair, instr(pair, '"') + 1))"""
    )
    segments = rf"""transform(split({unquoted}, r'\\\\'), piece -> replace(replace(piece, '\\n', '\n'), '\\"', '"'))"""
    unescaped = rf"IF(contains(pair, '\\'), array_join({segments}, '\\'), {unquoted})"
    pair_pattern = quoted(rf'[{{,]({_LABEL_NAME_PATTERN}="{_LABEL_VALUE_PATTERN})"')
    return (
        f"transform(regexp_extract_all(line, {pair_pattern}, 1), pair -> {unescaped})"
    )


def with_labels(samples_df: DataFrame, label_names: Sequence[str]) -> DataFrame:
    """Add a column with the value of each named label, or '' where the label is missing."""
    label_exprs = {
        name: f"coalesce(substr(try_element_at(filter(labels, pair -> startswith(pair, '{name}=')), -1), "
        f"{len(name) + 2}), '')"
        for name in label_names
    }
    return project(
        with_columns_evaluated_once(samples_df, labels=parse_sample_labels()),
        *samples_df.columns,
        **label_exprs,
    )
