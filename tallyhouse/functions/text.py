"""Strict parsers for JSON, CSV lines and URLs in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse `text` into a struct of `fields_ddl`, or null unless it is one complete JSON object.

    `from_json` ignores trailing content and returns partial results for malformed input, so the
    text is wrapped in an envelope whose end is only reached if nothing is missing or extra. Input
    that closes the envelope's array and opens another is rejected by a second, non-array envelope.
    """

    def parse_envelope(
        prefix: str, suffix: str, content_type: str
    ) -> tuple[Column, Column]:
        envelope = F.from_json(
            F.concat(
                F.lit('{"content":' + prefix), text, F.lit(suffix + ',"complete":true}')
            ),
            f"content {content_type}, complete boolean, corrupt string",
            _STRICT_JSON,
        )
        return envelope["content"], envelope["complete"] & envelope["corrupt"].isNull()

    objects, is_valid_array = parse_envelope("[", "]", f"array<struct<{fields_ddl}>>")
    _, is_valid_object = parse_envelope("", "", f"struct<{fields_ddl}>")
    # The second parse must be inside a branch for Spark to skip it on rows that do not need it.
    first_object = F.get(objects, 0)
    validated = F.when(~text.contains("]"), first_object).when(
        is_valid_object, first_object
    )
    return F.when(is_valid_array & (F.size(objects) == 1), validated)


def split_csv_line(line: Column, num_fields: int) -> Column:
    """Split a line into exactly `num_fields` raw fields, or null if the count or quoting is wrong.

    Spark's CSV reader silently repairs malformed quoting, hiding lines that must be quarantined.
    """
    well_formed = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z")
    terminated = F.concat(line, F.lit(","))
    return F.when(
        well_formed, F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD}),"), 1)
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field from `split_csv_line`, returning null if it is empty."""
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    value = F.when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
    return F.when(~field.isin("", '""'), value.otherwise(field))


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, returning null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def extract_url_host(url: Column) -> Column:
    """Extract the lowercase host after the first "://", or an empty string if there is none."""
    return F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))
