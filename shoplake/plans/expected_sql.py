"""DuckDB SQL fragments shared by the expected-result queries."""

_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_TOKEN_PATTERN = r"[\p{L}\p{N}_]+(\.\p{N}+)*"


def moment(expr: str = "timestamp") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN try_cast({expr} AS TIMESTAMP) END"


def event_time_subquery(
    table: str, *required_columns: str, time_column: str = "timestamp"
) -> str:
    """Build a subquery adding moment and day to rows with a valid time and non-null required columns."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("moment", *required_columns)
    )
    columns = f"*, {moment(time_column)} AS moment, moment::DATE AS day"
    return f"(SELECT {columns} FROM {table} WHERE {not_null_filter})"


def parse_decimal_sql(expr: str) -> str:
    number = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite({number}), {number}, NULL)"


def tokens(expr: str) -> str:
    return f"regexp_extract_all(lower(coalesce({expr}, '')), '{_TOKEN_PATTERN}')"


def json_object(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def json_field(document: str, name: str, data_type: str = "string") -> str:
    """Build SQL that extracts a JSON field as ``data_type``; non-string types are null on mismatch."""
    actual_type = f"json_type({document}, '$.{name}')"
    text = f"({document} ->> '$.{name}')"
    value = {
        "string": text,
        "bigint": f"if({actual_type} IN ('BIGINT', 'UBIGINT'), try_cast({text} AS BIGINT), NULL)",
        "double": f"if({actual_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE'), {text}::DOUBLE, NULL)",
        "array<string>": f"if({actual_type} = 'ARRAY', {document} ->> '$.{name}[*]', NULL)",
    }[data_type]
    return f"{value} AS {name}"


def desc_nulls_last(*columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


REGION = """CASE WHEN len(location) >= 2 THEN
    coalesce(array_to_string([coalesce(part, '') FOR part IN location[3:]], ', '), '') END"""
TYPED_KEYWORD = "lower(trim(search_keywords, ' '))"
