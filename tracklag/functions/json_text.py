"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_keys,
    map_values,
    md5,
    when,
)

from tracklag.functions.evaluation import let


def parse_json_document(
    text: Column, data_type: str, single_quotes: bool = False, exact_types: bool = False
) -> Column:
    """Parse text that is exactly one JSON value of `data_type`; return null otherwise.

    A field of the wrong type becomes null without affecting other fields. With `exact_types`, the
    whole document becomes null instead. One mistyped element nulls its entire array or map, so
    where that matters, parse the elements as strings and then parse each one separately.

    Plain `from_json` ignores content after the first value and returns partial results for a
    truncated document. To detect both, the text is wrapped as the first member of an envelope. The
    second is a sentinel keyed by the text's hash, so the text cannot forge it or inject other
    members undetected.
    """
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "error",
    }

    def parse(json_text: Column) -> Column:
        sentinel_key = md5(json_text)
        envelope = concat(
            lit('{"members":{"":'), json_text, lit(',"'), sentinel_key, lit('":null}}')
        )

        def parse_envelope(value_type: str) -> Column:
            return from_json(
                envelope, f"members map<string, {value_type}>, error string", options
            )

        def is_valid(parsed: Column) -> Column:
            has_expected_keys = map_keys(parsed["members"]) == array(
                lit(""), sentinel_key
            )
            return parsed["error"].isNull() & has_expected_keys

        def unwrap(parsed: Column) -> Column:
            is_usable = is_valid(parsed)
            if not exact_types:
                is_usable |= let(parse_envelope("string"), is_valid)
            return when(is_usable, map_values(parsed["members"])[0])

        return let(parse_envelope(data_type), unwrap)

    return let(text, parse)


def parse_json_object(fragment: Column, schema: str) -> Column:
    """Parse a JSON fragment into a struct; return null if it is not an object."""
    return when(fragment.startswith("{"), from_json(fragment, schema))


def parse_json_array(fragment: Column) -> Column:
    """Parse a JSON fragment into an array of strings; return null if it is not an array."""
    return when(fragment.startswith("["), from_json(fragment, "array<string>"))
