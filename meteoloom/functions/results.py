"""Raw result text -> missing values, numbers and JSON.

Nothing here goes through Python: sentinels, numeric prefixes and JSON
rendering are all built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoloom.functions import profiles

# Leading decimal number: sign, digits, point, exponent ("12.5d" -> 12.5,
# " 1.2e3" -> 1200). ASCII digits only, so INF, NaN and full-width digits
# never read as numbers.
_LEADING_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def without_sentinel(provider: Column, result: Column) -> Column:
    """Null when ``result`` equals the provider's missing-value text exactly."""
    sentinel = profiles.lookup(profiles.MISSING_SENTINEL, provider)
    return F.when(sentinel.isNotNull() & (result == sentinel), F.lit(None).cast("string")).otherwise(result)


def leading_number(text: Column) -> Column:
    """The leading decimal number of the trimmed text, or null."""
    token = F.regexp_extract(F.trim(text), _LEADING_NUMBER, 0)
    return F.when(token != "", token.try_cast("double"))


def finite_number(text: Column) -> Column:
    """The number that the text is as a whole, apart from spaces around it;
    null for any other text and for numbers too large for a double."""
    number = F.when(F.trim(text).rlike(_LEADING_NUMBER + r"\z"), leading_number(text))
    return F.when(F.abs(number) < float("inf"), number)


def truncated_integer(text: Column) -> Column:
    """The leading number truncated toward zero, as a long; null beyond a
    long's range. Every digit counts, so this does not go through a double,
    and digits after the point are cut off before any rounding."""
    token = F.regexp_extract(F.trim(text), _LEADING_NUMBER, 0)
    whole = F.regexp_replace(F.regexp_replace(token, "[.].*$", ""), "^([+-]?)$", "$10")
    scaled = token.try_cast("decimal(38,18)").try_cast("long")
    return F.when(token != "", F.when(token.rlike("[eE]"), scaled).otherwise(whole.try_cast("long")))


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal (escaped and quoted)."""
    return F.to_json(text.cast("variant"))


def result_json(value: Column, observation_type: Column, coerced: bool = False) -> Column:
    """Published result as JSON text, ``null`` for missing values.

    For measurements and counts (truncated to an integer), text that is a
    number as a whole becomes a JSON number, and any other text a JSON string,
    so nothing is altered on its way. With ``coerced`` they take the text's
    leading number, or ``null`` if it has none. A number too large for its type
    is no number here. Other types are always strings.
    """
    number, count = leading_number(value), truncated_integer(value)
    is_measure = observation_type == F.lit(profiles.OM_MEASUREMENT)
    is_count = observation_type == F.lit(profiles.OM_COUNT)
    usable = F.abs(number) < float("inf")
    if not coerced:
        usable = usable & F.trim(value).rlike(_LEADING_NUMBER + "$")
    return (F.when(value.isNull(), F.lit("null"))
            .when(is_measure & usable, number.cast("string"))
            .when(is_count & usable & count.isNotNull(), count.cast("string"))
            .when((is_measure | is_count) & F.lit(coerced), F.lit("null"))
            .otherwise(json_string(value)))


def json_kind(json_text: Column) -> Column:
    """``null``, ``number``, ``string`` or ``other`` for a JSON scalar text."""
    v = F.try_parse_json(json_text)
    schema = F.schema_of_variant(v)
    return (F.when(json_text.isNull() | v.isNull(), F.lit("invalid"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.lit("number"))
            .otherwise(F.lit("other")))


def json_equal(left: Column, right: Column) -> Column:
    """JSON equality of two scalar texts: numbers compare as numbers,
    strings as strings, ``null`` equals ``null``; ``102.2`` and ``"102.2"``
    differ. Never null."""
    lk, rk = json_kind(left), json_kind(right)
    lv, rv = F.try_parse_json(left), F.try_parse_json(right)
    same_number = F.try_variant_get(lv, "$", "double") == F.try_variant_get(rv, "$", "double")
    same_string = F.try_variant_get(lv, "$", "string") == F.try_variant_get(rv, "$", "string")
    same_other = F.to_json(lv) == F.to_json(rv)
    eq = (F.when(lk != rk, F.lit(False))
          .when(lk == "null", F.lit(True))
          .when(lk == "number", same_number)
          .when(lk == "string", same_string)
          .when(lk == "other", same_other)
          .otherwise(F.lit(False)))
    return F.coalesce(eq, F.lit(False))
