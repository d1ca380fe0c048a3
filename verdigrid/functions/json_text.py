"""Strict parsing of untrusted JSON with Spark's built-in parser.

``from_json`` is lenient: it ignores text after the first value and can't distinguish ``12`` from
``"12"`` in a string field. :func:`mark_strings` therefore prefixes every JSON string with a marker.
Members are then read as raw text whose first character identifies their type, so a type mismatch
never fails the parse and duplicate keys resolve to the last value.
"""

_STRING_MARKER = "_"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def mark_strings(raw_json: str) -> str:
    """Prefix every JSON string, including keys, with the marker. The other functions here expect marked JSON."""
    return rf"""regexp_replace({raw_json}, r'"((?:[^"\\]++|\\.)*+)"', '"{_STRING_MARKER}$1"')"""


def members(marked_json: str, *names: str) -> str:
    """Parse a JSON object into a struct with the raw text of ``names``, for use with :func:`get_member`."""
    fields = ", ".join(f"{_STRING_MARKER}{name} STRING" for name in names)
    return (
        f"from_json({marked_json}, '{fields}, broken STRING', {_STRICT_JSON_OPTIONS})"
    )


def get_member(parsed: str, name: str) -> str:
    """Return the raw text of a member, or null if it is missing or a JSON null."""
    return f"{parsed}.{_STRING_MARKER}{name}"


def is_single_object(marked_json: str, parsed: str) -> str:
    """Check whether ``marked_json``, parsed by :func:`members`, is a well-formed object with no trailing content."""
    # The appended sentinel is the only unmarked string, so the input can't spoof it.
    no_trailing_content = (
        f"""get_json_object(concat('[', {marked_json}, ',"end"]'), '$[1]') = 'end'"""
    )
    return rf"coalesce({marked_json} RLIKE r'^\s*\{{' AND {parsed}.broken IS NULL AND {no_trailing_content}, false)"


def has_members(marked_json: str, *names: str) -> str:
    """Check whether ``marked_json`` is an object containing all keys in ``names``, regardless of their values."""
    required_keys = ", ".join(f"'{_STRING_MARKER}{name}'" for name in names)
    return f"coalesce(array_size(array_except(array({required_keys}), json_object_keys({marked_json}))) = 0, false)"


def parse_number(raw_value: str) -> str:
    """Parse a member's raw text as a double, returning null unless it is an unquoted number."""
    return f"try_cast({raw_value} AS DOUBLE)"
