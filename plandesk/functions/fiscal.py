"""The 4-4-5 retail calendar as closed-form column expressions.

A fiscal year ``Y`` starts on the first Monday on or after 1 February of ``Y``
and a date belongs to the latest start that is not after it.  Weeks count from
1; each quarter has 13 weeks, split into months of 4, 4 and 5 weeks.  A year
normally has 52 weeks.  When the next start is 53 weeks away, week 53 is
handled by ``week53``:

* ``"reference"`` -- the warehouse's rule: the day takes its *calendar* year,
  quarter and month and fiscal week 1, and counts as an unsplit week.
* ``"extend"`` -- week 53 stays in its fiscal year, in quarter 4 and month 12.

Days before ``first_fiscal_year`` (when given) fall back the same way as week
53 under ``"reference"``; this reproduces calendars that start at a fixed year.

Everything here is a built-in expression, so it runs inside whole-stage
codegen and needs no lookup table or join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK53_MODES = ("reference", "extend")


def fiscal_year_start(year: Column) -> Column:
    """First Monday on or after 1 February of ``year``."""
    return F.next_day(F.make_date(year, F.lit(1), F.lit(31)), "Mon")


def _check_mode(week53: str) -> None:
    if week53 not in WEEK53_MODES:
        raise ValueError(f"week53 must be one of {WEEK53_MODES}, not {week53!r}")


def fiscal_fields(
    date: Column,
    week53: str = "reference",
    first_fiscal_year: int | None = None,
) -> dict[str, Column]:
    """4-4-5 fields of ``date`` as a dict of named columns.

    Keys: ``fiscal_year``, ``fiscal_quarter``, ``fiscal_month``, ``fiscal_week``
    (all bigint), ``fiscal_fallback`` (true where the calendar fallback applied)
    and ``fiscal_weeks_in_month`` (4, 5, or 6 for an extended month 12).
    A null date gives null fields.
    """
    _check_mode(week53)
    cal_year = F.year(date)
    fy = F.when(date >= fiscal_year_start(cal_year), cal_year).otherwise(cal_year - 1)
    week = F.floor(F.datediff(date, fiscal_year_start(fy)) / F.lit(7)) + 1
    pos = week - 1
    quarter_idx = F.floor(pos / F.lit(13))
    month_in_quarter = F.least(F.floor((pos % 13) / F.lit(4)), F.lit(2))
    reg_quarter = quarter_idx + 1
    reg_month = quarter_idx * 3 + month_in_quarter + 1
    reg_weeks = F.when(month_in_quarter == 2, F.lit(5)).otherwise(F.lit(4))

    is_53 = week > 52
    before_start = F.lit(False) if first_fiscal_year is None else fy < F.lit(first_fiscal_year)
    if week53 == "reference":
        fallback = is_53 | before_start
        year = F.when(fallback, cal_year).otherwise(fy)
        quarter = F.when(fallback, F.quarter(date)).otherwise(reg_quarter)
        month = F.when(fallback, F.month(date)).otherwise(reg_month)
        week_out = F.when(fallback, F.lit(1)).otherwise(week)
        weeks_in_month = F.when(fallback, F.lit(None)).otherwise(reg_weeks)
    else:
        fallback = before_start
        year = F.when(fallback, cal_year).otherwise(fy)
        quarter = F.when(fallback, F.quarter(date)).when(is_53, F.lit(4)).otherwise(reg_quarter)
        month = F.when(fallback, F.month(date)).when(is_53, F.lit(12)).otherwise(reg_month)
        week_out = F.when(fallback, F.lit(1)).otherwise(week)
        # Month 12 of a 53-week year holds six weeks.
        weeks_53_year = fiscal_year_start(fy + 1) > F.date_add(fiscal_year_start(fy), 364)
        weeks_in_month = (
            F.when(fallback, F.lit(None))
            .when((reg_month == 12) | is_53, F.when(weeks_53_year, F.lit(6)).otherwise(F.lit(5)))
            .otherwise(reg_weeks)
        )
    return {
        "fiscal_year": year.cast("bigint"),
        "fiscal_quarter": quarter.cast("bigint"),
        "fiscal_month": month.cast("bigint"),
        "fiscal_week": week_out.cast("bigint"),
        "fiscal_fallback": F.when(date.isNotNull(), fallback),
        "fiscal_weeks_in_month": weeks_in_month.cast("bigint"),
    }


def fiscal_period_name(fields: dict[str, Column]) -> Column:
    """Label such as ``FY2024-Q1-P01-W03`` built from :func:`fiscal_fields`."""
    return F.format_string(
        "FY%d-Q%d-P%02d-W%02d",
        fields["fiscal_year"],
        fields["fiscal_quarter"],
        fields["fiscal_month"],
        fields["fiscal_week"],
    )


def split_week_fields(date: Column) -> dict[str, Column]:
    """How the Monday-to-Sunday week holding ``date`` splits across a month end.

    Current-month days are those in the month where the week *ends* (its
    Sunday), capped at 7; prior-month days are the rest.  Keys:
    ``week_start`` (the Monday), ``week_end`` (the Sunday),
    ``prior_month_days``, ``current_month_days`` (bigint),
    ``proration_factor`` (round(current / 7, 6)) and ``is_partial_week``.
    """
    monday = F.date_sub(date, F.weekday(date))
    sunday = F.date_add(monday, 6)
    current = F.least(F.dayofmonth(sunday), F.lit(7))
    return {
        "week_start": monday,
        "week_end": sunday,
        "prior_month_days": (7 - current).cast("bigint"),
        "current_month_days": current.cast("bigint"),
        "proration_factor": F.round(current / F.lit(7.0), 6),
        "is_partial_week": current < 7,
    }


def proration_factor(
    date: Column, week53: str = "reference", first_fiscal_year: int | None = None
) -> Column:
    """The warehouse's week proration factor for a week dated ``date``.

    It is the current-month share of :func:`split_week_fields`, except on
    calendar fallback days (see :func:`fiscal_fields`), which count as whole
    weeks with factor 1.
    """
    fallback = fiscal_fields(date, week53, first_fiscal_year)["fiscal_fallback"]
    return F.when(fallback, F.lit(1.0)).otherwise(split_week_fields(date)["proration_factor"])
