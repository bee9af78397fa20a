"""Extract the counters that an HTML drift report embeds as JSON in an iframe."""

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.formats.json_text import with_parsed_json
from ridegauge.frames import with_columns_evaluated_once
from ridegauge.functions.literals import quoted
from ridegauge.functions.text import trim_whitespace
from ridegauge.functions.variants import json_list, json_text, json_type, member

_QUOTED_STRING_PATTERN = r""""[^"]*+"|'[^']*+'"""
# Match comments and scripts too, so that iframe tags inside them are skipped.
_IFRAME_PATTERN = rf"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<iframe(\s(?:{_QUOTED_STRING_PATTERN}|[^>\"'])*+)>"
_SRCDOC_PATTERN = rf"(?is)\A(?:(?!\ssrcdoc\s*=)(?:{_QUOTED_STRING_PATTERN}|.))*+\ssrcdoc\s*=\s*({_QUOTED_STRING_PATTERN}|\S++)"
_OUTER_QUOTES_PATTERN = r"""(?s)\A(["'])(.*)\1\z"""
# The report's JSON payload is delimited by these two JavaScript variable declarations.
_PAYLOAD_PATTERN = (
    r"(?s)var\s+report_dashboard_[^=]*=\s*(\{.*?\})\s*;\s*var\s+additional_graphs_"
)


def with_counters(pages_df: DataFrame) -> DataFrame:
    """Add ``counters``, each page's (label, value) pairs in order, or null if the page has no payload."""
    attribute = f"regexp_replace(regexp_extract(tag, {quoted(_SRCDOC_PATTERN)}, 1), {quoted(_OUTER_QUOTES_PATTERN)}, '$2')"
    srcdocs = f"transform(regexp_extract_all(content, {quoted(_IFRAME_PATTERN)}, 1), tag -> {attribute})"
    scripts_df = pages_df.withColumn(
        "script", _unescape_srcdoc(F.expr(f"get(array_remove({srcdocs}, ''), 0)"))
    )
    payloads_df = with_columns_evaluated_once(
        scripts_df, payload=f"regexp_extract(script, {quoted(_PAYLOAD_PATTERN)}, 1)"
    )

    widget_counters = f"transform({json_list('doc', '$.widgets')}, w -> {json_list('w', '$.params.counters')})"
    label = json_text("counter", "$.label")
    is_supported_type = f"{json_type('counter', '$.value')} IN ('STRING', 'BIGINT')"
    value = f"IF({is_supported_type}, {member('counter', '$.value', 'string')}, '')"
    pairs = (
        f"transform(coalesce(flatten(array_compact({widget_counters})), array()), "
        f"counter -> named_struct('label', {trim_whitespace(label)}, 'value', {trim_whitespace(value)}))"
    )
    counters = f"IF(doc IS NULL, NULL, filter({pairs}, counter -> counter.label != ''))"
    return with_columns_evaluated_once(
        with_parsed_json(payloads_df, "payload"), counters=counters
    )


def counter_value(label_substring: str) -> str:
    """Return the last value of the first label that contains ``label_substring``, ignoring case."""
    label_matches = f"contains(lower(next.label), {quoted(label_substring.lower())})"
    merge_expr = (
        f"IF(IF(found IS NULL, {label_matches}, next.label = found.label), next, found)"
    )
    return (
        f"aggregate(counters, get(counters, -1), (found, next) -> {merge_expr}).value"
    )


def _unescape_srcdoc(attribute: Column) -> Column:
    """Unescape HTML entities twice: once for the attribute and once for the embedded page."""

    @F.pandas_udf("string")
    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: html.unescape(html.unescape(text)), na_action="ignore"
        )

    return decode(attribute)
