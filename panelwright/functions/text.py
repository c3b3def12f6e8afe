"""String expressions for category labels, unquoted CSV, strict JSON and natural sorting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column

MISSING_CATEGORY = "nan"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def to_category_string(value: Column | str) -> Column:
    """Cast a value to the string used for categorical encoding. Null maps to ``nan``."""
    return F.coalesce(as_column(value).cast("string"), F.lit(MISSING_CATEGORY))


def parse_unsigned_integer(text: Column | str, max_digits: int = 18) -> Column:
    """Parse a string of ASCII digits as a bigint; return null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def parse_decimal(text: Column | str, signed: bool = True) -> Column:
    """Parse plain decimal notation as a double; return null for exponents, padding, etc."""
    text = as_column(text)
    sign = "-?" if signed else ""
    return F.when(text.rlike(rf"\A{sign}[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF. A trailing newline does not add an empty line."""
    return F.split(F.regexp_replace(text, r"\r?\n\z", ""), r"\r?\n")


def first_line(text: Column | str) -> Column:
    """Return the text before the first LF or CRLF, without splitting the rest."""
    return F.split(text, r"\r?\n", 2)[0]


def parse_json(text: Column | str, schema: str) -> Column:
    """Strictly parse a JSON document against a schema; extract the result with ``json_value``.

    On its own, ``from_json`` returns partial results for malformed documents and ignores anything
    after the first value. Wrapping the document in an envelope object detects both cases. The text
    must also parse as the only element of an array, so it cannot inject fields into the envelope.
    """
    text = as_column(text)
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    suffix = F.lit(',"end_of_document":true}')
    envelope = F.concat(F.lit('{"value":'), F.when(is_single_value, text), suffix)
    envelope_schema = f"value {schema}, end_of_document boolean, fault string"
    return F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)


def json_value(parsed: Column | str) -> Column:
    """Return the value from ``parse_json``, or null unless the text was exactly one valid value."""
    parsed = as_column(parsed)
    return F.when(parsed["end_of_document"] & parsed["fault"].isNull(), parsed["value"])


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Quoted numbers return null."""
    return F.to_json(value).try_cast("double")


def json_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def normalize_key(key: Column | str) -> Column:
    """Convert a key to snake case, e.g. ``Server Queue`` to ``server_queue``."""
    return F.translate(F.lower(key), " ", "_")


def format_header(key: str) -> str:
    """Convert a key to title case, e.g. ``server_queue`` to ``Server Queue``."""
    return " ".join(map(str.capitalize, key.replace("_", " ").split(" ")))


def natural_sort_key(text: Column | str) -> Column:
    """Build a sort key that compares digit runs numerically, so ``b2`` precedes ``b10``.

    Numbers are compared by length and then by digits, ignoring leading zeros, so they cannot
    overflow.
    """
    pattern = F.lit(r"([^0-9]*)(?:0*([0-9]+))?")
    return F.zip_with(
        F.regexp_extract_all(text, pattern, 1),
        F.regexp_extract_all(text, pattern, 2),
        lambda word, digits: F.struct(
            word.alias("word"), F.length(digits).alias("size"), digits.alias("digits")
        ),
    )
