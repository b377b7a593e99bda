"""Column expressions that parse delimited and fixed-width record lines.

The record formats are those the counting jobs read:

* listen logs: ``user|track|shared|radio|skipped``;
* sales lines: comma-separated, the country in field 8;
* stored counts: ``key<TAB>count[<TAB>...]``;
* weather lines: fixed width, date in columns 7-14, daily maximum in 40-45 and
  minimum in 48-53 (1-based).

Field splitting follows the classic ``String.split`` rule: split at every
separator and drop trailing empty fields. Integers are strict: an optional sign
and decimal digits, no blanks, inside the 32-bit signed range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INT = r"\A[+-]?[0-9]+\z"
# One CSV field, each preceded by a comma (the line gets a leading comma first):
# either a double-quoted field, whose quotes may be doubled, ending at a comma or
# the line end, or a run of characters other than a comma. Possessive repeats keep
# a very long quoted field from recursing once per character.
CSV_FIELD = r",(?:\"[^\"]*+(?:\"\"[^\"]*+)*+\"(?=,|\z)|[^,]*)"

WEATHER_MIN_LENGTH = 53
MISSING_TEMPERATURE = 9999.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Fields of a line split at every ``sep`` (a literal character), trailing
    empty fields dropped. An empty line, or one of only separators, gives ``[]``."""
    line = _col(line)
    esc = "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
    # Most lines do not end with the separator; only those need the regex.
    stripped = F.when(
        F.endswith(line, F.lit(sep)), F.regexp_replace(line, f"(?:{esc})+\\z", "")
    ).otherwise(line)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, esc, -1)
    )


def strict_int(s: Column | str) -> Column:
    """A decimal 32-bit integer with optional sign and no blanks, else null."""
    s = _col(s)
    return F.when(s.rlike(STRICT_INT), s.try_cast("int"))


def field(arr: Column, n: int) -> Column:
    """1-based field ``n`` of an array, null when the array is shorter."""
    return F.try_element_at(arr, F.lit(n))


def listen_fields(fields: Column | str) -> Column:
    """``struct(user_id INT, track_id INT, valid BOOLEAN, skipped STRING)`` from
    the split fields of a listen line (see :func:`split_fields`).

    Valid lines have exactly five fields, the first two strict integers. Ids are
    null when the line is not valid. Pass a column reference so the split is
    computed once.
    """
    f = _col(fields)
    user = strict_int(field(f, 1))
    track = strict_int(field(f, 2))
    valid = F.coalesce((F.size(f) == 5) & user.isNotNull() & track.isNotNull(), F.lit(False))
    return F.struct(
        F.when(valid, user).alias("user_id"),
        F.when(valid, track).alias("track_id"),
        valid.alias("valid"),
        F.when(valid, F.regexp_replace(field(f, 5), r"\r\z", "")).alias("skipped"),
    )


def _temperature_text(line: Column, start: int) -> Column:
    return F.trim(F.substring(line, start, 6))


def _to_temperature(text: Column) -> Column:
    v = text.try_cast("float")
    return F.when(~F.isnan(v) & (v != F.lit(MISSING_TEMPERATURE).cast("float")), v)


def weather_texts(line: Column | str) -> Column:
    """``struct(line, max_txt, min_txt)``: the trimmed temperature slices."""
    line = _col(line)
    return F.struct(
        line.alias("line"),
        _temperature_text(line, 40).alias("max_txt"),
        _temperature_text(line, 48).alias("min_txt"),
    )


def weather_fields(texts: Column | str) -> Column:
    """Parse a fixed-width weather line from its :func:`weather_texts` struct.

    Returns ``struct(status, station, day, t_max, t_min)`` where status is
    ``'empty'``, ``'short'``, ``'not_number'`` or ``'ok'``. Temperatures of 9999
    or NaN are null.
    """
    t = _col(texts)
    line = t["line"]
    max_num = t["max_txt"].try_cast("float")
    min_num = t["min_txt"].try_cast("float")
    status = (
        F.when(line == "", F.lit("empty"))
        .when(F.length(line) < WEATHER_MIN_LENGTH, F.lit("short"))
        .when(max_num.isNull() | min_num.isNull(), F.lit("not_number"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return F.struct(
        status.alias("status"),
        F.when(ok, F.substring(line, 1, 5)).alias("station"),
        F.when(ok, F.substring(line, 7, 8)).alias("day"),
        F.when(ok, _to_temperature(t["max_txt"])).alias("t_max"),
        F.when(ok, _to_temperature(t["min_txt"])).alias("t_min"),
    )


def sales_fields(fields: Column | str) -> Column:
    """``struct(fields INT, country STRING)`` from the split fields of a sales
    line (plain comma split, trailing empty fields dropped); country is field 8
    when at least eight fields remain, else null."""
    f = _col(fields)
    n = F.size(f)
    return F.struct(n.alias("fields"), F.when(n >= 8, field(f, 8)).alias("country"))


def csv_fields(line: Column | str) -> Column:
    """Fields of one CSV record: double quotes enclose fields that may hold
    commas, and a doubled quote inside stands for one quote."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD), 0)
    return F.transform(
        raw,
        lambda x: F.when(
            x.rlike(r'\A,".*"\z'),
            F.replace(F.substring(x, 3, F.length(x) - 3), F.lit('""'), F.lit('"')),
        ).otherwise(F.substring(x, 2, F.length(x))),
    )


def count_fields(fields: Column | str) -> Column:
    """Parse a stored ``key<TAB>count`` line from its split fields.

    Returns ``struct(fields INT, key STRING, cnt BIGINT, valid BOOLEAN)``: key is
    field 1 and cnt field 2 read as a strict 32-bit integer (null, and valid
    false, otherwise).
    """
    f = _col(fields)
    n = F.size(f)
    cnt = strict_int(field(f, 2)).cast("long")
    return F.struct(
        n.alias("fields"),
        F.when(n >= 2, field(f, 1)).alias("key"),
        F.when(n >= 2, cnt).alias("cnt"),
        ((n >= 2) & cnt.isNotNull()).alias("valid"),
    )
