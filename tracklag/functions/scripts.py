"""Extract scripts from HTML pages and parse the JavaScript literals they assign."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    forall,
    get,
    lit,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    try_add,
    try_make_timestamp_ntz,
    when,
)

from tracklag.functions.cells import non_empty
from tracklag.functions.evaluation import let
from tracklag.functions.json_text import parse_json_document

# HTML comments and unclosed scripts match with an empty capture group, so the search skips them.
# Possessive quantifiers avoid backtracking and stack growth, regardless of script size.
_SCRIPT_PATTERN = (
    r"(?is)<!--(?:[^-]++|-(?!->))*+"
    r"""|<script(?=[\s/>])(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
    r"(?:>((?:[^<]++|<(?!/script\s*+>))*+)</script\s*+>|.*+)"
)

_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""

# Each match is anchored to the end of the previous one and consumes whole string literals, so
# calls inside strings are ignored.
_DATE_CALL_PATTERN = rf"(?s)\G((?:[^\"'n]++|{_STRING_PATTERN}|n(?!ew Date\())*+)new Date\((\d+,\d+,\d+)\)"
# Valid literals never contain raw control characters, so this is a safe delimiter for the calls.
_SENTINEL = "\x01"


def script_bodies(html: Column) -> Column:
    """Extract the non-empty bodies of a page's closed, uncommented scripts, in document order."""
    return array_remove(regexp_extract_all(html, lit(_SCRIPT_PATTERN), 1), "")


def find_first_script(scripts: Column, marker: str) -> Column:
    """Return the first script containing `marker`, as a struct of `script_pos` and `script`."""
    indexed_scripts = transform(
        scripts, lambda script, i: struct(i.alias("script_pos"), script.alias("script"))
    )
    return get(
        F.filter(indexed_scripts, lambda entry: entry["script"].contains(marker)), 0
    )


def extract_array_literal(script: Column, variable: str, multiline: bool) -> Column:
    """Extract the text of the first array literal assigned to `variable`, up to the next `];`."""
    char_class = r"[^\]]" if multiline else r"[^\]\n]"
    pattern = rf"{re.escape(variable)}\s*=\s*(\[(?:{char_class}++|\](?!;))*+\]);"
    return let(regexp_extract(script, pattern, 1), non_empty)


def extract_object_entries(script: Column, variable: str) -> Column:
    """Extract the first flat object literal assigned to `variable`, as `key` and `value` structs.

    Duplicate keys keep the last value, as in JavaScript. Returns null if the literal is not JSON.
    """
    pattern = rf"(?s)\b{re.escape(variable)}\s*=\s*(\{{(?:{_STRING_PATTERN}|[^{{}}\"']++)*+\}})"
    literal = regexp_extract(script, pattern, 1)
    raw_entries = map_entries(
        parse_json_document(literal, "map<string, string>", single_quotes=True)
    )
    return let(
        reverse(raw_entries),
        lambda entries: F.filter(
            entries,
            lambda entry, i: array_position(entries["key"], entry["key"]) == i + 1,
        ),
    )


def parse_literal_rows(literal: Column, date_calls: bool = False) -> Column:
    """Parse an array of arrays into rows of text cells; return null for any other input.

    The literal must be JSON, except that strings may be single-quoted and, with `date_calls`,
    a cell may be `new Date(y,m,d)` with a zero-based month, which is converted to yyyy-mm-dd.
    Invalid dates keep the original call text instead of rolling over as they would in JavaScript.
    """
    text = let(literal, _replace_date_calls) if date_calls else literal
    parsed = parse_json_document(
        text, "array<array<string>>", single_quotes=True, exact_types=True
    )
    return let(
        parsed, lambda rows: when(forall(rows, lambda row: row.isNotNull()), rows)
    )


def _replace_date_calls(literal: Column) -> Column:
    def to_iso_date(parts: Column) -> Column:
        year, month, day = (get(parts, i).try_cast("int") for i in range(3))
        timestamp = try_make_timestamp_ntz(
            year, try_add(month, lit(1)), day, *[lit(0)] * 3
        )
        return when(year.between(1, 9999), timestamp.cast("date").cast("string"))

    def rewrite_segment(segment: Column, index: Column) -> Column:
        call = concat(lit("new Date("), segment, lit(")"))
        text = coalesce(let(split(segment, ","), to_iso_date), call)
        return when(index % 2 == 0, segment).otherwise(concat(lit('"'), text, lit('"')))

    segments = split(
        regexp_replace(literal, _DATE_CALL_PATTERN, f"$1{_SENTINEL}$2{_SENTINEL}"),
        _SENTINEL,
    )
    return when(
        ~literal.contains(_SENTINEL),
        array_join(transform(segments, rewrite_segment), ""),
    )
