"""Expressions over text."""

from collections.abc import Mapping

from ridegauge.functions.literals import quoted

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim_whitespace(text: str) -> str:
    """The text without outer white space of any kind; ``trim`` only removes spaces."""
    return f"btrim({text}, {quoted(WHITE_SPACE)})"


def full_match(text: str, pattern: str) -> str:
    """Whether the whole text matches the pattern."""
    whole = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {quoted(whole)})"


def first_non_empty(*texts: str) -> str:
    """The first text that is neither null nor empty."""
    candidates = ", ".join(f"nullif({text}, '')" for text in texts)
    return f"coalesce({candidates})"


def first_matching_label(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """The first label whose condition holds."""
    branches = " ".join(
        f"WHEN {test} THEN {quoted(label)}" for label, test in cases.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def all_matching_labels(cases: Mapping[str, str]) -> str:
    """The sorted array of all labels whose condition holds."""
    entries = ", ".join(
        f"IF({cases[label]}, {quoted(label)}, NULL)" for label in sorted(cases)
    )
    return f"array_compact(array({entries}))"


def portable_uri(uri: str) -> str:
    """An artifact location without the machine-specific part before its run store."""
    tail = f"regexp_substr({uri}, '(?is)mlruns.*')"
    return f"coalesce(replace({tail}, '\\\\', '/'), {uri})"
