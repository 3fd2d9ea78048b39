"""Product-code and contract-month rules as native column expressions.

These replace per-row Python parsing: each rule is a ``when`` branch, and
``coalesce`` keeps the first branch that produces a value.
"""

from __future__ import annotations

import functools

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout_engine.functions.text import col, strip

# Futures month letters for January to December.
MONTH_LETTERS = "FGHJKMNQUVXZ"

# Three-letter month names, January to December, tested in this order.
MONTH_NAMES = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN",
               "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Date spellings tried, in order, once the earlier rules have failed.
DEFAULT_DATE_FORMATS = (
    "yyyy-M-d", "yyyy/M/d", "yyyy.M.d", "yyyyMMdd",
    "yyyy-M", "yyyy/M", "M/d/yyyy", "d/M/yyyy", "M/yyyy",
)

# How each date pattern letter run reads: a regex group and its field.
_DATE_FIELDS = {"yyyy": ("([0-9]{4})", "y"), "MM": ("([0-9]{2})", "m"), "M": ("([0-9]{1,2})", "m"),
                "dd": ("([0-9]{2})", "d"), "d": ("([0-9]{1,2})", "d")}

# Day zero of spreadsheet serial dates, and the largest serial accepted.
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL_DAYS = 106751

_TIME_OF_DAY = r"[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?$"


def month_letter(month: Column) -> Column:
    """Month letter for 1-12, empty text for anything else (never null)."""
    letters = F.array(*[F.lit(x) for x in MONTH_LETTERS])
    idx = F.when((month >= 1) & (month <= 12), month - F.lit(1))
    return F.coalesce(F.get(letters, idx.cast("int")), F.lit(""))


def product_root(code: Column | str) -> Column:
    """Strip the expiry from a product code: ``CLM26`` -> ``CL``, ``ESM6`` -> ``ES``.

    Codes of at most three characters, or with a dot or a space, are kept.
    Two trailing digits drop three characters; one drops two. The month
    letter is never validated, so ``NK225`` gives ``NK``. Null stays null.
    """
    return _product_root(strip(code))


def _product_root(s: Column) -> Column:
    n = F.length(s)
    last = F.substring(s, -1, 1)
    second_last = F.substring(s, -2, 1)
    keep = (n <= 3) | s.contains(".") | s.contains(" ")
    two_digits = last.rlike("^[0-9]$") & second_last.rlike("^[0-9]$")
    one_digit = last.rlike("^[0-9]$")
    return (
        F.when(keep, s)
        .when(two_digits, F.substring(s, F.lit(1), n - F.lit(3)))
        .when(one_digit, F.substring(s, F.lit(1), n - F.lit(2)))
        .otherwise(s)
    )


def _date_pattern(fmt: str) -> tuple[str, dict[str, int]]:
    """A full-match regex for a date format and the group of each field."""
    regex, groups, i = "^", {}, 0
    while i < len(fmt):
        for token in ("yyyy", "MM", "M", "dd", "d"):
            if fmt.startswith(token, i):
                part, field_name = _DATE_FIELDS[token]
                regex += part
                groups[field_name] = len(groups) + 1
                i += len(token)
                break
        else:
            regex += "\\" + fmt[i] if not fmt[i].isalnum() else fmt[i]
            i += 1
    return regex + "$", groups


def _date_month_code(text: Column, fmt: str) -> Column:
    """Contract code of ``text`` read with ``fmt``, or null if it does not fit.

    The fields are taken with a regex and the date checked arithmetically
    (month 1-12, day within the month), so a failed read costs no exception.
    """
    regex, groups = _date_pattern(fmt)
    year = F.regexp_extract(text, regex, groups["y"]).cast("int")
    month = F.regexp_extract(text, regex, groups["m"]).cast("int")
    valid = text.rlike(regex) & (month >= 1) & (month <= 12)
    if "d" in groups:
        day = F.regexp_extract(text, regex, groups["d"]).cast("int")
        month_start = F.make_date(year, F.when(valid, month).otherwise(F.lit(1)), F.lit(1))
        valid = valid & (day >= 1) & (day <= F.dayofmonth(F.last_day(month_start)))
    return F.when(valid, F.concat(month_letter(month), year.cast("string")))


def contract_month_code(value: Column | str,
                        date_formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Turn a contract-month spelling into a contract code such as ``M2026``.

    Rules, first match wins, on the stripped text ``s``:

    a. already a code (one capital letter and four digits): ``s``;
    b. a spreadsheet serial (5+ characters, digits with at most one dot,
       integer part at most 106751): month and year of 1899-12-30 plus it;
    c. ``YYMM``: letter, ``20``, ``YY``;
    d. ``YYYYMM``: letter, ``YYYY``;
    e. a month name and a 2-4 digit run: letter and the first run, with
       ``20`` in front unless it has four digits;
    f. a valid date in the first of ``date_formats`` it fits, after dropping
       a time of day.

    Months outside 1-12 in rules c and d give an empty letter. Every branch
    is a lazily evaluated ``when``, so most values stop at the first rules.
    On a DataFrame prefer ``with_contract_month_code``, which computes the
    stripped text once per row instead of inlining it into every rule.
    """
    s = strip(value)
    return month_code_of_stripped(s, _without_time_of_day(s), date_formats)


def with_contract_month_code(df: DataFrame, source: str, target: str,
                             date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
                             only_when: Column | None = None) -> DataFrame:
    """Add ``target``: the contract code of column ``source``.

    The stripped text and the date text are staged as their own columns so
    the optimizer keeps each computed once per row. With ``only_when``, rows
    where it is false keep ``source`` unchanged.
    """
    stripped, date_text = f"__{target}_s", f"__{target}_t"
    staged = df.withColumn(stripped, strip(source))
    staged = staged.withColumn(date_text, _without_time_of_day(F.col(stripped)))
    code = _month_code_rules(stripped, date_text, tuple(date_formats))
    if only_when is not None:
        code = F.when(only_when, code).otherwise(F.col(source))
    return staged.withColumn(target, code).drop(stripped, date_text)


@functools.cache
def _month_code_rules(stripped: str, date_text: str, date_formats: tuple[str, ...]) -> Column:
    """The rule expression over two named columns, built once per process
    (it has about a thousand nodes; column expressions are immutable).

    The rules are applied as a function to an array of one text. Written straight
    into the projection they would make its generated method, and all other column
    rules in it, too long for the JVM to compile, several times slower per row.
    """
    codes = F.transform(F.array(stripped), lambda s: month_code_of_stripped(s, F.col(date_text), date_formats))
    return F.get(codes, F.lit(0))


def _without_time_of_day(s: Column) -> Column:
    return F.when(s.contains(":"), F.regexp_replace(s, _TIME_OF_DAY, "")).otherwise(s)


def with_product_root(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the product root of column ``source``, stripping once."""
    stripped = f"__{target}_s"
    staged = df.withColumn(stripped, strip(source))
    return staged.withColumn(target, _product_root(F.col(stripped))).drop(stripped)


def month_code_of_stripped(s: Column, date_text: Column,
                           date_formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """The contract-month rules on already stripped text ``s``; ``date_text``
    is ``s`` without a trailing time of day."""

    rule_a = F.when(s.rlike(r"^[A-Z][0-9]{4}$"), s)

    # Rules b to d read digits with at most one dot, rule e all other text.
    numeric = s.rlike(r"^[0-9]*\.?[0-9]*$")

    int_part = F.substring_index(s, ".", 1)
    serial = F.when(int_part == F.lit(""), F.lit(0)).otherwise(int_part.try_cast("int"))
    serial_ok = (F.length(s) >= 5) & (serial <= F.lit(MAX_SERIAL_DAYS))
    serial_day = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial)
    rule_b = F.when(
        serial_ok,
        F.concat(month_letter(F.month(serial_day)), F.year(serial_day).cast("string")),
    )

    rule_c = F.when(
        (F.length(s) == 4) & ~s.contains("."),
        F.concat(month_letter(F.substring(s, 3, 2).cast("int")), F.lit("20"), F.substring(s, 1, 2)),
    )
    rule_d = F.when(
        (F.length(s) == 6) & ~s.contains("."),
        F.concat(month_letter(F.substring(s, 5, 2).cast("int")), F.substring(s, 1, 4)),
    )

    upper = F.upper(s)
    name_letter = F.lit(None).cast("string")
    for i in reversed(range(12)):
        name_letter = F.when(upper.contains(MONTH_NAMES[i]), F.lit(MONTH_LETTERS[i])).otherwise(name_letter)
    year_run = F.regexp_extract(s, r"[0-9]{2,4}", 0)
    rule_e = F.when(
        name_letter.isNotNull() & (year_run != F.lit("")),
        F.concat(
            name_letter,
            F.when(F.length(year_run) == 4, year_run).otherwise(F.concat(F.lit("20"), year_run)),
        ),
    )

    fits_a_format = date_text.rlike("|".join(_date_pattern(fmt)[0] for fmt in date_formats))
    rule_f = F.when(fits_a_format, F.coalesce(*[_date_month_code(date_text, fmt) for fmt in date_formats]))

    by_kind = F.when(numeric, F.coalesce(rule_b, rule_c, rule_d)).otherwise(rule_e)
    return F.when(s.isNotNull(), F.coalesce(rule_a, by_kind, rule_f))


def compose_year_month(year_text: Column | str, month_text: Column | str) -> Column:
    """Join year and month text into one integer, written without leading zeros.

    ``'2026'`` and ``'06'`` give ``'202606'``; ``'09'`` and ``'03'`` give ``'903'``.
    Null unless the stripped concatenation is only ASCII digits.
    """
    t = strip(F.concat(col(year_text), col(month_text)))
    return F.when(
        t.rlike(r"^[0-9]+$"),
        F.regexp_replace(t, r"^0+(?=[0-9])", ""),
    )
