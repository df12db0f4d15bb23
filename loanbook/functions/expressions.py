"""Column expressions used by the cleaning jobs and the analyses.

Each function returns a Spark ``Column`` made of built-in expressions, so they
run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two-digit years from this value on belong to the previous century
# (69-99 mean 1969-1999, 00-68 mean 2000-2068), as in the C library's %y.
CENTURY_PIVOT_YEAR = 2069

# Day-month-year text of loan dates and payment times.
DATE_FORMAT = "d-MMM-yy"
# Payment time with colons and a 12-hour clock, as read by the analysis.
ANALYSIS_TIME_FORMAT = "d-MMM-yy hh:mm:ss a"
# Payment time with dots, a one-to-nine digit fraction and a 12-hour clock, as read by the loader.
LOADER_TIME_FORMAT = "d-MMM-yy hh.mm.ss.SSSSSSSSS a"
# A zero nine-digit fraction, removed by the analysis before it reads a time.
ZERO_FRACTION = ".000000000"

MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"
# The usual form of a date, and of the clock time after it as each reader takes it.
_USUAL_DATE = rf"^\d\d-(?i:{'|'.join(MONTHS[i : i + 3] for i in range(0, 36, 3))})-\d\d"
_USUAL_CLOCK = {
    ANALYSIS_TIME_FORMAT: r" (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (?i:[AP]M)",
    LOADER_TIME_FORMAT: r" (?:0[1-9]|1[0-2])\.[0-5]\d\.[0-5]\d\.0{9} (?i:[AP]M)",
}


def _fail(message: str, raw: Column) -> Column:
    """An expression that fails the job, naming the offending raw value."""
    return F.raise_error(F.concat(F.lit(message), F.coalesce(raw.cast("string"), F.lit("NULL"))))


def _unshift_century(ts: Column, is_date: bool) -> Column:
    back = F.add_months(ts, -1200) if is_date else ts - F.make_ym_interval(F.lit(100), F.lit(0))
    return F.when(F.year(ts) >= CENTURY_PIVOT_YEAR, back).otherwise(ts)


def _usual_time(text: Column, clock: str = "") -> Column:
    """Zone-less timestamp of text such as ``02-JAN-24``, followed by a time if ``clock`` matches one; NULL for any other form.

    Equals what the format parsers give for such text, at a fraction of their time.
    """
    def number(at: int) -> Column:
        return F.substring(text, at, 2).try_cast("int")

    month = F.floor((F.position(F.upper(F.substring(text, 4, 3)), F.lit(MONTHS)) + 2) / 3).cast("int")
    hour = number(11) % 12 + F.when(F.upper(F.substring(text, -2, 1)) == "P", 12).otherwise(0)
    time = (hour, number(14), number(17)) if clock else (F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(_USUAL_DATE + clock + r"\z"), F.try_make_timestamp_ntz(number(8) + 2000, month, number(1), *time))


def loan_date(text: Column, strict: bool = True, parsed: Column | None = None) -> Column:
    """Date of day-month-year text such as ``02-Jan-24``, ``2-JAN-24``.

    One- or two-digit day, English month abbreviation in any case, two-digit
    year.  With ``strict`` a value that does not parse fails the job.
    ``parsed`` may carry ``try_to_date(text, DATE_FORMAT)`` computed in an
    earlier projection, so the text is parsed once per row.
    """
    if parsed is None:
        parsed = F.try_to_date(text, DATE_FORMAT)
    value = _unshift_century(parsed, is_date=True)
    return F.coalesce(value, _fail("unparseable loan date: ", text)) if strict else value


def tenure_days(text: Column, strict: bool = True) -> Column:
    """Integer number of days of text such as ``14 days``; fails the job otherwise."""
    parsed = F.regexp_extract(text, r"^(\d+) days$", 1).try_cast("int")
    return F.coalesce(parsed, _fail("unparseable tenure: ", text)) if strict else parsed


def normalise_time_text(text: Column) -> Column:
    """Drop a zero nine-digit fraction and turn the remaining dots into colons.

    Text without the zero fraction is returned unchanged.
    """
    return F.when(
        F.instr(text, ZERO_FRACTION) > 0,
        F.translate(F.replace(text, F.lit(ZERO_FRACTION), F.lit("")), ".", ":"),
    ).otherwise(text)


def _try_parse_ntz(text: Column, fmt: str, needs: str) -> Column:
    """Zone-less timestamp of ``text`` in ``fmt``, or NULL when it does not parse.

    ``try_to_timestamp`` only tests the format; the value comes from
    ``to_timestamp_ntz`` so that wall-clock times inside a daylight-saving gap of
    the session zone are kept as written.  Works with ANSI mode on or off.
    ``needs`` is a literal of ``fmt`` (such as ``:``), so text without it cannot
    parse and skips the parser's failure path.
    """
    ok = (F.instr(text, needs) > 0) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit(fmt)))


def with_payment_time(df: DataFrame, source: str, target: str, reader: str = "analysis") -> DataFrame:
    """Add ``target``: the payment time of text column ``source``; NULL when unreadable.

    ``reader="analysis"``: after :func:`normalise_time_text` the text is read as
    a colon time with a 12-hour clock, else as a bare date at midnight; a
    non-zero fraction or a dotted time without fraction is unreadable.
    ``reader="loader"``: a dotted time with a one-to-nine digit fraction (kept to
    the microsecond), else a bare date at midnight; the colon form is
    unreadable.  Two-digit years from 69 on are moved back a century.

    Each step is its own projection, so the optimizer keeps every parse as one
    evaluation per row instead of inlining it into each later reference.
    """
    if reader == "analysis":
        text, time_format, time_mark = normalise_time_text(F.col(source)), ANALYSIS_TIME_FORMAT, ":"
    elif reader == "loader":
        text, time_format, time_mark = F.col(source), LOADER_TIME_FORMAT, "."
    else:
        raise ValueError(f"unknown payment time reader: {reader}")
    steps = df.withColumn("_pt_text", text)
    usual = F.coalesce(_usual_time(F.col("_pt_text"), _USUAL_CLOCK[time_format]), _usual_time(F.col("_pt_text")))
    steps = steps.withColumn("_pt_time", F.coalesce(usual, _try_parse_ntz(F.col("_pt_text"), time_format, time_mark)))
    steps = steps.withColumn(
        "_pt_any",
        F.coalesce(F.col("_pt_time"), F.when(~F.col("_pt_text").contains(" "), _try_parse_ntz(F.col("_pt_text"), DATE_FORMAT, "-"))),
    )
    return steps.withColumn(target, _unshift_century(F.col("_pt_any"), is_date=False)).drop("_pt_text", "_pt_time", "_pt_any")


def month_from_code(code: Column, strict: bool = True) -> Column:
    """First day of the month of a ``YYYYMM`` integer; fails the job on an invalid code."""
    # Codes of the usual form need no parser.
    usual = code.between(100001, 999912) & (code % 100).between(1, 12)
    parsed = F.when(usual, F.make_date(F.floor(code / 100).cast("int"), (code % 100).cast("int"), F.lit(1)))
    parsed = parsed.otherwise(F.try_to_date(code.cast("string"), "yyyyMM"))
    return F.coalesce(parsed, _fail("invalid booking month: ", code)) if strict else parsed


def split_month_code(code: Column) -> tuple[Column, Column]:
    """Year (first four characters) and month (next two) of a ``YYYYMM`` code, as text."""
    text = code.cast("string")
    return F.substring(text, 1, 4), F.substring(text, 5, 2)


def money(col: Column) -> Column:
    """An amount with cents as an exact decimal, for sums and comparisons; NULL if it is no finite number."""
    return col.try_cast("decimal(18,2)")


def month_label(col: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(col, "yyyy-MM")


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties to even on the scaled value."""
    scale = float(10**digits)
    return F.rint(col.cast("double") * scale) / scale


def round_half_away(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties away from zero."""
    scale = float(10**digits)
    x = col.cast("double")
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def clip(col: Column, low: float | None, high: float | None) -> Column:
    """Clamp into ``[low, high]``; NULL stays NULL; either bound may be absent."""
    out = col
    if low is not None:
        out = F.when(out < F.lit(low), F.lit(low)).otherwise(out)
    if high is not None:
        out = F.when(out > F.lit(high), F.lit(high)).otherwise(out)
    return out


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    return ratio(num, den) * 100.0


def holds(pred: Column) -> Column:
    """``pred`` with NULL read as false, for filters over derived columns.

    A plain comparison lets the optimizer infer ``IS NOT NULL`` for every
    column inside it and push that test down to the scan, where an expensive
    derivation (such as the payment-time parse behind ``days_to_due``) would be
    evaluated a second time per row.  A ``coalesce`` is not null-intolerant, so
    nothing is inferred and the derivation runs once.
    """
    return F.coalesce(pred, F.lit(False))


def present(col: Column, smallest: float = -(2**31)) -> Column:
    """``col IS NOT NULL`` in the form :func:`holds` explains.

    ``smallest`` is the least value of the column's type: the default suits
    32-bit integers, ``float("-inf")`` suits doubles (NaN sorts above every
    number).  Every non-NULL value is at least that, so the test is exact;
    ``IS NOT NULL`` itself would again be pushed down to the scan.
    """
    return holds(col >= F.lit(smallest))


def is_exactly(col: Column, value: str) -> Column:
    """True only for an exact, case- and space-sensitive match; NULL gives false."""
    return col.eqNullSafe(F.lit(value))
