"""Small column-expression helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    num, den = col(num), col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only white space (spaces, tabs, line breaks)."""
    c = col(c)
    return c.isNull() | (F.regexp_replace(c, r"^\s+$", "") == F.lit(""))


def micros_to_units(c: str | Column) -> Column:
    return col(c).cast("double") / F.lit(float(MICROS))


def local_day(ts: str | Column) -> Column:
    """Midnight of a zone-less timestamp, as a zone-less timestamp."""
    return col(ts).cast("date").cast("timestamp_ntz")


def local_hour(ts: str | Column) -> Column:
    """Start of the hour of a zone-less timestamp, as a zone-less timestamp."""
    ts = col(ts)
    return local_day(ts) + F.make_dt_interval(F.lit(0), F.hour(ts))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours elapsed from start to end."""
    return F.timestamp_diff("HOUR", col(start), col(end))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from start to end."""
    return F.timestamp_diff("DAY", col(start), col(end))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Days from start to end, rounded down (also for negative spans); zone-less, so no daylight shifts."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(86_400 * MICROS)).cast("bigint")


def epoch_micros_to_timestamp(c: str | Column) -> Column:
    """Zone-less timestamp of an epoch-microsecond count, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", col(c).cast("long"), epoch)


def sorted_join(values: str | Column, sep: str = " / ") -> Column:
    """Distinct values of an array in code-point order, joined by sep."""
    return F.array_join(F.array_sort(F.array_distinct(col(values))), sep)


def py_list_repr(values: str | Column) -> Column:
    """A sorted array of strings printed the way Python prints a list of strings: single quotes, or double
    quotes for a value that holds a single quote and no double quote; backslashes are doubled, and
    line breaks and tabs print as escapes."""
    def quote(x: Column) -> Column:
        for char, printed in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            x = F.replace(x, F.lit(char), F.lit(printed))
        has_single = F.instr(x, "'") > 0
        has_double = F.instr(x, '"') > 0
        return (
            F.when(has_single & ~has_double, F.concat(F.lit('"'), x, F.lit('"')))
            .otherwise(F.concat(F.lit("'"), F.replace(x, F.lit("'"), F.lit("\\'")), F.lit("'")))
        )

    quoted = F.transform(F.array_sort(col(values)), quote)
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def md5_pick_key(seed: str, *parts: str | Column) -> Column:
    """Lower-case hex md5 of 'seed|part1|part2|...', the reproducible tie-break of one-of-many picks."""
    return F.md5(F.concat_ws("|", F.lit(seed), *[col(p) for p in parts]))


def strip_space(c: str | Column) -> Column:
    """Text without surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
