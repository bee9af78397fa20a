"""Parse JSON documents stored in a string column."""

from pyspark.sql import DataFrame

from ridegauge.frames import with_columns_evaluated_once
from ridegauge.functions.literals import sql_map
from ridegauge.functions.variants import member

# Parse strict JSON, without the parser's default limits on string and number length.
_JSON_PARSER_OPTIONS = sql_map(
    {
        **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "'false'"),
        **dict.fromkeys(("maxStringLen", "maxNumLen"), f"'{2**31 - 1}'"),
    }
)


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``doc``; null unless it is exactly one well-formed JSON object.

    For duplicate keys the last value wins. This function enables the session option that allows them.
    Spark's parser ignores anything after the first value, so the text is wrapped in an array with its
    hash appended as a sentinel. The sentinel is the second element only if there is no trailing content.

    A well-formed document over the 128 MB variant limit fails the job instead of being treated as malformed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = f"string(xxhash64({json_col}))"

    def parse_with_sentinel(element_type: str) -> str:
        parsed = f"from_json(concat('[', {json_col}, ',', {sentinel}, ']'), 'array<{element_type}>', {_JSON_PARSER_OPTIONS})"
        return rf"IF({json_col} RLIKE r'\A\s*\{{', {parsed}, NULL)"

    doc_expr = (
        f"CASE WHEN {member('get(_sealed, 1)', data_type='string')} = {sentinel} THEN _sealed[0] "
        f"WHEN get({parse_with_sentinel('string')}, 1) = {sentinel} THEN raise_error('a JSON document is too large to hold') END"
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, _sealed=parse_with_sentinel("variant")),
        doc=doc_expr,
    ).drop("_sealed")
