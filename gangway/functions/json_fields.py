"""Strict reading of typed fields from a JSON object, with built-in functions only.

Most bodies come from a program that writes the expected fields in their declared order. One
pattern validates and cuts such a *plain* body at under half the cost of a JSON parser, which
reads all others. Both ways give the same values.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?\z"
_MAYBE_NON_STRING = r'\A(?:[-0-9\[{"]|true\z|false\z)'

# Values that are certain to be in range and need no unescaping.
_SIMPLE_VALUE_PATTERNS = {
    "int": r"(-?(?:0|[1-9][0-9]{0,8}+))",
    "double": r"((?:0|-?[1-9][0-9]{0,14}+)(?:\.[0-9]{1,20}+)?+)",
    "string": r'"([^"\\\x00-\x1f]*+)"',
}
_WHITESPACE = r"[ \t\r\n]*+"

# Two things are rewritten for the parser. It would round a fraction to a double, unless that is
# quoted; and it has a limit on names that no option lifts, so long ones are emptied. Both patterns
# also match every other string, to keep it whole and never start inside one.
_OPEN_STRING = r'"(?s:[^"\\]++|\\.)*+'
_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_FRACTION_OR_STRING = rf'({_OPEN_STRING})(?:(")({_WHITESPACE}:{_WHITESPACE})({_FRACTION})(?={_WHITESPACE}[,}}])|("?))'
_LONG_NAME_THRESHOLD = 10_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_NAME_OR_STRING = rf'("){_CHARACTER}{{{_LONG_NAME_THRESHOLD},}}+(")(?={_WHITESPACE}:)|({_OPEN_STRING}"?)'


def extract_simple_values(body: Column, types: Mapping[str, str]) -> Column:
    """For a plain body, '{' and then the text of each value; for any other, only empty texts."""
    members = ",".join(
        f'{_WHITESPACE}"{re.escape(name)}":{_WHITESPACE}{_SIMPLE_VALUE_PATTERNS[kind]}'
        for name, kind in types.items()
    )
    pattern = rf"\A(?:(\{{){members}{_WHITESPACE}\}}\z|(?s:.*+))"
    groups = '"'.join(f"${number}" for number in range(1, len(types) + 2))
    return F.split(F.regexp_replace(body, pattern, groups), '"')


def parse_with_sentinels(body: Column, names: Sequence[str]) -> Column:
    """The parser's view of a body, for `object_fields`.

    `from_json` ignores whatever follows the first value. The body is therefore parsed as an array
    element between two seals, which are both in place only if it is exactly one value. A seal is a
    hash of the body, so a body cannot bring its own. `from_json` also carries on after some syntax
    errors, and admits to those only in its corrupt-record field.
    """
    members = ", ".join(f"`{name}`: string" for name in names)
    opening = f'{{"{names[0]}":"'
    before = (F.lit('{"values":[' + opening), _make_sentinel(body), F.lit('"},'))
    after = (F.lit("," + opening), _make_sentinel(body), F.lit('"}]}'))
    schema = f"values array<struct<{members}>>, corrupt string"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    # Each failure costs the parser an exception, which most broken bodies can be spared.
    may_be_object = F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
    exact = F.regexp_replace(
        _strip_long_names(body), _FRACTION_OR_STRING, "$1$2$3$2$4$2$5"
    )
    return F.when(
        may_be_object, F.from_json(F.concat(*before, exact, *after), schema, options)
    )


def extract_object_fields(body: Column, parsed: Column, names: Sequence[str]) -> Column:
    """A struct with the text of each named field, or null unless `body` is one JSON object.

    Strings come unescaped and other values as their JSON text. Names are case-sensitive and of a
    repeated name the last counts.
    """
    values = parsed["values"]
    first_seal, last_seal = (F.get(values, position)[names[0]] for position in (0, 2))
    is_sealed = (
        (F.size(values) == 3)
        & (first_seal == last_seal)
        & (last_seal == _make_sentinel(body))
    )
    return F.when(is_sealed & parsed["corrupt"].isNull(), F.get(values, 1))


def get_typed_field(body: Column, fields: Column, name: str, type_name: str) -> Column:
    """One of the `object_fields` as 'string', 'double' or 'int'; null if it is none of that type.

    Numbers must be finite and may be sent as strings; 3.0 is the int 3.
    """
    text = fields[name]
    if type_name == "string":
        return F.when(_is_string(body, text, name), text)
    number = text.try_cast("double")
    fits = F.abs(number) < float("inf") if type_name == "double" else _is_integer(text)
    return F.when(text.rlike(_JSON_NUMBER) & fits, number.try_cast(type_name))


def _is_integer(number: Column) -> Column:
    """Decided from the digits of a JSON number, since a double would round a fraction away."""
    whole, fraction, exponent = (
        F.regexp_extract(number, _JSON_NUMBER, at) for at in (1, 2, 3)
    )
    digits = F.length(F.rtrim(F.concat(whole, fraction), F.lit("0")))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0))
    return (digits == 0) | (digits <= F.length(whole) + shift)


def _strip_long_names(body: Column) -> Column:
    emptied = F.regexp_replace(body, _LONG_NAME_OR_STRING, "$1$2$3")
    return F.when(F.octet_length(body) > _LONG_NAME_THRESHOLD, emptied).otherwise(body)


def _make_sentinel(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _is_string(body: Column, text: Column, name: str) -> Column:
    """The text 1 may have been sent as 1 or "1"; only such doubtful fields are parsed again."""
    parsed = F.from_json(
        _strip_long_names(body), f"`{name}` variant", _STRICT_JSON_OPTIONS
    )
    sent_as = F.schema_of_variant(parsed[name])
    return F.when(text.rlike(_MAYBE_NON_STRING), sent_as == "STRING").otherwise(True)
