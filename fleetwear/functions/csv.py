"""Spark SQL expressions for splitting CSV lines and parsing their fields into typed values.

These functions take and return SQL strings. A dataset needs several hundred such expressions, and a string reaches
the JVM in one Py4J call, whereas `Column` objects need about a dozen per operator.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from fleetwear.functions.values import to_sql_literals

LINE_END = r"\r?\n"

# Null tokens used in landed files, followed by the broader set commonly written by other tools.
NULL_TOKENS = ["", "NA", "NaN"]
_COMMON_NULL_TOKENS = ["", "na", "n/a", "<na>", "nan", "nat", "none", "null"]

# Validation patterns per type. Spark's casts alone would also accept padded strings, "1d" or "2015".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    TimestampNTZType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# Matches a comma and the following field. Possessive quantifiers prevent backtracking, keeping the match linear.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'

_UNQUOTE = """field -> IF(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""


def split_fields(line: str) -> str:
    """Return SQL that splits a line on commas outside double quotes and unquotes the fields without trimming."""
    quote_aware_split = (
        f"transform(regexp_extract_all(',' || {line}, r'{_FIELD_PATTERN}'), {_UNQUOTE})"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def parse_header(line: str) -> str:
    """Return SQL that parses a header line into lowercase column names, stripping any byte order mark."""
    return split_fields(rf"lower(regexp_replace({line}, r'\A\x{{FEFF}}', ''))")


def has_columns(header: str, columns: list[str]) -> str:
    """Return a SQL predicate that is true when the `header` array contains all of `columns`."""
    return f"size(array_except(array({to_sql_literals(columns)}), {header})) = 0"


def null_if_missing(field: str) -> str:
    """Return SQL that replaces any of `NULL_TOKENS` with null."""
    return f"IF({field} IN ({to_sql_literals(NULL_TOKENS)}), NULL, {field})"


def try_parse(field: str, data_type: DataType) -> str:
    """Return SQL that casts a field to `data_type`, yielding null for malformed or non-finite values."""
    if data_type == StringType():
        return field
    cast_expr = f"try_cast({field} AS {data_type.simpleString()})"
    if data_type not in _TYPE_PATTERNS:
        return cast_expr
    is_valid = f"{field} RLIKE r'{_TYPE_PATTERNS[data_type]}'"
    if data_type == DoubleType():
        is_valid += f" AND abs({cast_expr}) < double('Infinity')"
    return f"IF({is_valid}, {cast_expr}, NULL)"


def parse(field: str, data_type: DataType, error_context: str) -> str:
    """Like `try_parse`, but fail the job on a malformed value, reporting `error_context` and the value.

    Because a single field can fail the whole job, all common null tokens are accepted, case-insensitively.
    """
    expected = (
        "yyyy-MM-dd HH:mm:ss time"
        if data_type == TimestampNTZType()
        else data_type.simpleString()
    )
    format_args = to_sql_literals(
        [f"Malformed value in %s: '%s' is not a valid {expected}", error_context]
    )
    raise_error_expr = f"raise_error(format_string({format_args}, {field}))"
    return f"coalesce({try_parse(field, data_type)}, IF({has_value(field)}, {raise_error_expr}, NULL))"


def has_value(field: str) -> str:
    """Return a SQL predicate that is true when a field is not a common null token, ignoring case."""
    return f"lower({field}) NOT IN ({to_sql_literals(_COMMON_NULL_TOKENS)})"
