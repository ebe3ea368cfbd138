"""Point-of-sale (sell-through) reports on weekly rows dated on their Monday.

POS ``fiscal_year``/``fiscal_week`` are 4-4-5 fields, unlike the plan's,
which are calendar months: never join the two on ``fiscal_year``; go through
calendar months (:func:`pos_monthly_by_day`) instead.

Weekly to monthly has three modes, one operator each:

* :func:`pos_monthly` -- the warehouse's proration.  A week's factor is the
  share of its days in the month where it *ends*, and the whole weighted
  amount is credited to the month of its Monday.  The earlier-month share of
  a split week is dropped, so about a tenth of a flat series is lost; this
  mode exists to reproduce the warehouse's monthly POS figures.
* :func:`pos_monthly_by_day` -- each week's amount is shared among the
  calendar months of its seven days.  Totals are kept.
* :func:`pos_monthly_fiscal` -- unweighted sums by 4-4-5 fiscal month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plandesk.functions.fiscal import fiscal_fields, proration_factor, split_week_fields
from plandesk.functions.numeric import ratio_or_null
from plandesk.operators._common import where_equal
from plandesk.operators.current import distinct_records

WEEK_COLUMNS = (
    "sku_id",
    "key_account_id",
    "date_id",
    "fiscal_year",
    "fiscal_week",
    "pos_units",
    "pos_dollars",
    "inventory_on_hand_units",
    "weeks_of_supply",
)


def pos_weekly(
    pos: DataFrame,
    fiscal_year: int,
    sku_id: str | None = None,
    key_account_id: str | None = None,
    fiscal_week_start: int | None = None,
    fiscal_week_end: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """POS rows of a fiscal year in an inclusive range of stored fiscal weeks."""
    rows = where_equal(pos, fiscal_year=fiscal_year, sku_id=sku_id, key_account_id=key_account_id)
    if fiscal_week_start is not None:
        rows = rows.where(F.col("fiscal_week") >= fiscal_week_start)
    if fiscal_week_end is not None:
        rows = rows.where(F.col("fiscal_week") <= fiscal_week_end)
    rows = rows.select(*WEEK_COLUMNS)
    if limit is not None:
        rows = rows.orderBy("date_id", "sku_id", "key_account_id").limit(limit)
    return rows


def split_weeks(pos: DataFrame) -> DataFrame:
    """For each distinct POS date, how its Monday-Sunday week splits across months."""
    fields = split_week_fields(F.col("date_id"))
    return (
        pos.select("date_id")
        .distinct()
        .select(
            "date_id",
            fields["prior_month_days"].alias("prior_month_days"),
            fields["current_month_days"].alias("current_month_days"),
            fields["proration_factor"].alias("proration_factor"),
            fields["is_partial_week"].alias("is_partial_week"),
        )
    )


def pos_monthly(
    pos: DataFrame,
    year: int | None = None,
    sku_id: str | None = None,
    key_account_id: str | None = None,
    week53: str = "reference",
    first_fiscal_year: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Monthly POS with the warehouse's week proration (see module notes).

    Units and dollars are weighted by the week's proration factor and summed
    into the month of its Monday; ``avg_inventory`` and ``avg_wos`` are plain
    means.  ``year`` filters the calendar year.
    """
    date = F.col("date_id")
    factor = proration_factor(date, week53, first_fiscal_year)
    rows = where_equal(pos, sku_id=sku_id, key_account_id=key_account_id).select(
        "sku_id",
        "key_account_id",
        F.year(date).cast("bigint").alias("calendar_year"),
        F.month(date).cast("bigint").alias("calendar_month"),
        F.date_format(date, "MMMM").alias("calendar_month_name"),
        (F.col("pos_units") * factor).alias("_units"),
        (F.col("pos_dollars") * factor).alias("_dollars"),
        "inventory_on_hand_units",
        "weeks_of_supply",
    )
    if year is not None:
        rows = rows.where(F.col("calendar_year") == year)
    out = rows.groupBy(
        "sku_id", "key_account_id", "calendar_year", "calendar_month", "calendar_month_name"
    ).agg(
        F.sum("_units").alias("pos_units_monthly"),
        F.sum("_dollars").alias("pos_dollars_monthly"),
        F.avg("inventory_on_hand_units").alias("avg_inventory"),
        F.avg("weeks_of_supply").alias("avg_wos"),
    )
    if limit is not None:
        out = out.orderBy("calendar_year", "calendar_month", "sku_id", "key_account_id").limit(limit)
    return out


def month_shares(date: F.Column, days: int = 7) -> F.Column:
    """The calendar months covered by ``days`` days from ``date``, with day counts.

    An array of at most two structs (year, month, days), so a week explodes
    into one row per month it touches.
    """
    first_days = F.least(F.datediff(F.last_day(date), date) + 1, F.lit(days))
    later = F.date_add(date, days - 1)
    return F.filter(
        F.array(
            F.struct(F.year(date).alias("y"), F.month(date).alias("m"), first_days.alias("d")),
            F.struct(F.year(later).alias("y"), F.month(later).alias("m"), (days - first_days).alias("d")),
        ),
        lambda s: s["d"] > 0,
    )


def pos_monthly_by_day(pos: DataFrame) -> DataFrame:
    """Monthly POS with each week shared among its months by days, keeping totals.

    Means of inventory and weeks of supply are over the weeks with at least
    one day in the month.
    """
    shares = pos.select(
        "sku_id",
        "key_account_id",
        "pos_units",
        "pos_dollars",
        "inventory_on_hand_units",
        "weeks_of_supply",
        F.explode(month_shares(F.col("date_id"))).alias("_share"),
    )
    fraction = F.col("_share.d") / F.lit(7.0)
    return (
        shares.select(
            "sku_id",
            "key_account_id",
            F.col("_share.y").cast("bigint").alias("calendar_year"),
            F.col("_share.m").cast("bigint").alias("calendar_month"),
            (F.col("pos_units") * fraction).alias("_units"),
            (F.col("pos_dollars") * fraction).alias("_dollars"),
            "inventory_on_hand_units",
            "weeks_of_supply",
        )
        .groupBy("sku_id", "key_account_id", "calendar_year", "calendar_month")
        .agg(
            F.sum("_units").alias("pos_units"),
            F.sum("_dollars").alias("pos_dollars"),
            F.avg("inventory_on_hand_units").alias("avg_inventory"),
            F.avg("weeks_of_supply").alias("avg_wos"),
        )
    )


def pos_monthly_fiscal(
    pos: DataFrame, week53: str = "reference", first_fiscal_year: int | None = None
) -> DataFrame:
    """POS by 4-4-5 fiscal month, labelled with the calendar month name of each Monday.

    A fiscal month whose weeks start in two calendar months gives two rows.
    """
    fields = fiscal_fields(F.col("date_id"), week53, first_fiscal_year)
    return (
        pos.select(
            "sku_id",
            "key_account_id",
            fields["fiscal_year"].alias("fiscal_year"),
            fields["fiscal_month"].alias("fiscal_month"),
            F.date_format("date_id", "MMMM").alias("gregorian_month_name"),
            "pos_units",
            "pos_dollars",
            "inventory_on_hand_units",
            "weeks_of_supply",
        )
        .groupBy("sku_id", "key_account_id", "fiscal_year", "fiscal_month", "gregorian_month_name")
        .agg(
            F.sum("pos_units").alias("pos_units"),
            F.sum("pos_dollars").alias("pos_dollars"),
            F.avg("inventory_on_hand_units").alias("avg_inventory"),
            F.avg("weeks_of_supply").alias("avg_wos"),
        )
    )


def pos_vs_sell_in(pos_by_month: DataFrame, plan: DataFrame, version_id: str = "LATEST_EST"):
    """POS beside sell-in per SKU, account and calendar month.

    Both sides are stacked and summed in one aggregation, so a key present on
    either side appears once and a null account forms its own group without
    a null-safe join.
    """
    keys = ["sku_id", "key_account_id", "year", "month"]
    pos_side = pos_by_month.select(
        "sku_id",
        "key_account_id",
        F.col("calendar_year").alias("year"),
        F.col("calendar_month").alias("month"),
        F.col("pos_units").alias("_pos"),
        F.lit(None).cast("double").alias("_sell_in"),
    )
    plan_side = plan.where(
        (F.col("version_id") == version_id) & F.col("sell_in_units").isNotNull()
    ).select(
        "sku_id",
        "key_account_id",
        F.col("fiscal_year").alias("year"),
        F.col("fiscal_month").alias("month"),
        F.lit(None).cast("double").alias("_pos"),
        F.col("sell_in_units").alias("_sell_in"),
    )
    summed = (
        pos_side.unionByName(plan_side)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("_pos"), F.lit(0.0)).alias("pos_units"),
            F.coalesce(F.sum("_sell_in"), F.lit(0.0)).alias("sell_in_units"),
        )
    )
    return summed.withColumn("ratio", ratio_or_null(F.col("pos_units"), F.col("sell_in_units")))


def sell_through_by_account(
    pos: DataFrame, plan: DataFrame, version_id: str = "LATEST_EST"
) -> DataFrame:
    """Sell-through and quarter-end weeks of supply per account and calendar quarter.

    ``pos`` and ``plan`` are current rows.  Per key account (NULL is a
    group), calendar year and quarter:

    * ``pos_units`` -- POS with each week shared among its months by days
      (as :func:`pos_monthly_by_day`), 0 when none;
    * ``sell_in_units`` -- non-null sell-in of ``version_id``, the plan's
      year and month read as calendar ones, 0 when none;
    * ``skus`` -- SKUs with POS or sell-in in the quarter;
    * ``sell_through_rate`` -- ``pos_units / sell_in_units`` (NULL unless
      sell-in is positive);
    * ``end_inventory_units`` -- over the SKUs counted in ``skus``, the
      inventory of each SKU's last week (by Monday) in the quarter that
      reports one, NULL when none does;
    * ``weeks_of_supply`` -- that inventory over the quarter's mean weekly
      POS (``pos_units`` over the quarter's days / 7), NULL unless POS is
      positive.

    The current POS is read once; each side is reduced per SKU, account and
    quarter first (partial aggregates; the last inventory is a ``max_by``),
    the sides are stacked and combined per SKU, and only then summed per
    account, so an account holding most of the rows is combined map-side at
    every step.
    """
    sku_quarter = ["sku_id", "key_account_id", "year", "quarter"]

    def quarter_of(month):
        return (F.floor((month - 1) / 3) + 1).cast("bigint")

    def side(df, pos_units=None, sell_in=None, inventory=None):
        return df.select(
            *sku_quarter,
            (pos_units if pos_units is not None else F.lit(None)).cast("double").alias("_pos"),
            (sell_in if sell_in is not None else F.lit(None)).cast("double").alias("_sell_in"),
            (inventory if inventory is not None else F.lit(None)).cast("double").alias("_inv"),
        )

    # One pass over the current POS: a week's units are shared among the
    # months of its days, and its inventory rides on the first share, which
    # is always the month of its Monday.
    shares = pos.select(
        "sku_id",
        "key_account_id",
        "date_id",
        "pos_units",
        "inventory_on_hand_units",
        F.posexplode(month_shares(F.col("date_id"))).alias("_i", "_share"),
    )
    monday_inventory = (F.col("_i") == 0) & F.col("inventory_on_hand_units").isNotNull()
    pos_side = (
        shares.select(
            "sku_id",
            "key_account_id",
            F.col("_share.y").cast("bigint").alias("year"),
            quarter_of(F.col("_share.m")).alias("quarter"),
            (F.col("pos_units") * F.col("_share.d") / F.lit(7.0)).alias("_units"),
            F.when(monday_inventory, F.col("inventory_on_hand_units")).alias("_inventory"),
            F.when(monday_inventory, F.col("date_id")).alias("_inventory_date"),
        )
        .groupBy(*sku_quarter)
        .agg(
            F.sum("_units").alias("_units"),
            F.max_by("_inventory", "_inventory_date").alias("_last"),
        )
    )
    pos_side = side(pos_side, pos_units=F.col("_units"), inventory=F.col("_last"))
    sell_in = (
        plan.where(
            (F.col("version_id") == version_id)
            & F.col("sell_in_units").isNotNull()
            & F.col("fiscal_month").between(1, 12)
        )
        .select(
            "sku_id",
            "key_account_id",
            F.col("fiscal_year").alias("year"),
            quarter_of(F.col("fiscal_month")).alias("quarter"),
            "sell_in_units",
        )
        .groupBy(*sku_quarter)
        .agg(F.sum("sell_in_units").alias("sell_in_units"))
    )
    plan_side = side(sell_in, sell_in=F.col("sell_in_units"))
    per_sku = (
        pos_side.unionByName(plan_side)
        .groupBy(*sku_quarter)
        .agg(
            F.sum("_pos").alias("_pos"),
            F.sum("_sell_in").alias("_sell_in"),
            F.sum("_inv").alias("_inv"),
            F.count("_pos").alias("_has_pos"),
            F.count("_sell_in").alias("_has_sell_in"),
        )
    )
    per_account = (
        per_sku.where((F.col("_has_pos") > 0) | (F.col("_has_sell_in") > 0))
        .groupBy("key_account_id", "year", "quarter")
        .agg(
            F.count("*").alias("skus"),
            F.coalesce(F.sum("_pos"), F.lit(0.0)).alias("pos_units"),
            F.coalesce(F.sum("_sell_in"), F.lit(0.0)).alias("sell_in_units"),
            F.sum("_inv").alias("end_inventory_units"),
        )
    )
    start = F.make_date(F.col("year"), F.col("quarter") * 3 - 2, F.lit(1))
    weeks = F.datediff(F.add_months(start, 3), start) / F.lit(7.0)
    return per_account.select(
        "key_account_id",
        "year",
        "quarter",
        "skus",
        "pos_units",
        "sell_in_units",
        ratio_or_null(F.col("pos_units"), F.col("sell_in_units")).alias("sell_through_rate"),
        "end_inventory_units",
        F.when(
            F.col("pos_units") > 0, F.col("end_inventory_units") / (F.col("pos_units") / weeks)
        ).alias("weeks_of_supply"),
    )


def pos_demand_spikes(
    pos: DataFrame, weeks: int = 8, min_weeks: int = 4, threshold: float = 3.0
) -> DataFrame:
    """POS weeks far from the pair's recent norm: demand shifts or feed errors.

    ``pos`` holds current rows.  For each SKU-account pair (a NULL account is
    a pair of its own) the weeks with known units are taken in date order;
    a week's norm is the mean and sample standard deviation of the pair's
    previous ``weeks`` such weeks.  With at least ``min_weeks`` of them and a
    positive deviation, ``z_score`` = (units - mean) / deviation, and weeks
    with ``|z_score| > threshold`` are returned as a 'spike' or a 'drop'.

    The window runs per pair over one row per week, so its size is set by
    the calendar; a large account spreads over its many pairs.
    """
    pair = Window.partitionBy("sku_id", "key_account_id").orderBy("date_id")
    before = pair.rowsBetween(-weeks, -1)
    rows = pos.where(F.col("pos_units").isNotNull() & F.col("date_id").isNotNull()).select(
        "sku_id",
        "key_account_id",
        "date_id",
        "pos_units",
        F.count("pos_units").over(before).alias("prior_weeks"),
        F.avg("pos_units").over(before).alias("trailing_mean"),
        F.stddev_samp("pos_units").over(before).alias("trailing_std"),
    )
    z = (F.col("pos_units") - F.col("trailing_mean")) / F.col("trailing_std")
    scored = rows.where(
        (F.col("prior_weeks") >= min_weeks) & (F.col("trailing_std") > 0)
    ).withColumn("z_score", z)
    return scored.where(F.abs(F.col("z_score")) > threshold).select(
        "sku_id",
        "key_account_id",
        "date_id",
        "pos_units",
        "prior_weeks",
        "trailing_mean",
        "trailing_std",
        "z_score",
        F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
    )


def inventory_projection(
    pos: DataFrame,
    plan: DataFrame,
    weeks_ahead: int = 13,
    rate_weeks: int = 8,
    version_id: str = "LATEST_EST",
) -> DataFrame:
    """Projected on-hand units per SKU-account for the weeks after the last report.

    ``pos`` and ``plan`` are current rows; pairs need a SKU and an account.
    A pair starts from its latest POS week with a reported inventory
    (``start_date``, that inventory).  Each following week (Mondays
    ``start_date`` + 7, + 14, ... for ``weeks_ahead`` weeks):

    * ``receipts_units`` -- the pair's planned monthly sell-in of
      ``version_id`` (sell-in where known, else total forecast units, NULL
      read as 0) spread evenly over the days of its month, summed over the
      week's seven days;
    * ``expected_pos_units`` -- the mean POS units of the pair's last
      ``rate_weeks`` weeks with known units up to ``start_date``, never
      below 0 (0 without such weeks);
    * ``projected_on_hand`` -- the start inventory plus receipts less
      expected POS through that week, and ``stockout`` when it is below 0.

    The current POS is read once and shuffled once by pair; its windows see
    one row per week of a pair, so their size is set by the calendar.  The
    running balance is a window over at most ``weeks_ahead`` rows of a pair.
    """
    pair = ["sku_id", "key_account_id"]
    inventory = F.col("inventory_on_hand_units")
    known = pos.where(
        F.col("sku_id").isNotNull() & F.col("key_account_id").isNotNull() & F.col("date_id").isNotNull()
    ).select(*pair, "date_id", "pos_units", "inventory_on_hand_units")
    # One pass per pair: the latest week with an inventory is the start, and
    # weeks with known units on or before it are numbered latest first.
    whole_pair = Window.partitionBy(*pair)
    latest_first = (
        Window.partitionBy(*pair)
        .orderBy(F.col("date_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = known.withColumn(
        "_start", F.max(F.when(inventory.isNotNull(), F.col("date_id"))).over(whole_pair)
    )
    counted = F.col("pos_units").isNotNull() & (F.col("date_id") <= F.col("_start"))
    marked = marked.withColumn(
        "_recent", F.sum(F.when(counted, F.lit(1)).otherwise(F.lit(0))).over(latest_first)
    )
    starts = (
        marked.where(F.col("_start").isNotNull())
        .groupBy(*pair)
        .agg(
            F.max("_start").alias("start_date"),
            F.max_by("inventory_on_hand_units", F.when(inventory.isNotNull(), F.col("date_id"))).alias(
                "start_on_hand"
            ),
            F.avg(F.when(counted & (F.col("_recent") <= rate_weeks), F.col("pos_units"))).alias("_rate"),
        )
    )
    weeks = starts.select(
        *pair,
        "start_date",
        "start_on_hand",
        F.coalesce(F.greatest(F.col("_rate"), F.lit(0.0)), F.lit(0.0)).alias("expected_pos_units"),
        F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))).alias("week_index"),
    ).withColumn("week_start", F.date_add(F.col("start_date"), F.col("week_index") * 7))
    monthly = plan.where(
        (F.col("version_id") == version_id) & F.col("fiscal_month").between(1, 12)
    ).select(
        *pair,
        F.col("fiscal_year").alias("_y"),
        F.col("fiscal_month").alias("_m"),
        F.coalesce(F.col("sell_in_units"), F.col("total_forecast_units"), F.lit(0.0)).alias("_units"),
    )
    week_columns = [*pair, "week_index", "start_date", "week_start", "start_on_hand", "expected_pos_units"]
    shares = weeks.select(
        *week_columns, F.explode(month_shares(F.col("week_start"))).alias("_share")
    ).select(
        *week_columns,
        F.col("_share.y").cast("bigint").alias("_y"),
        F.col("_share.m").cast("bigint").alias("_m"),
        F.col("_share.d").alias("_days"),
    )
    month_days = F.dayofmonth(F.last_day(F.make_date(F.col("_y"), F.col("_m"), F.lit(1))))
    # The week's own columns ride along in the grouping; each is fixed by the pair and week.
    receipts = (
        shares.join(monthly, [*pair, "_y", "_m"], "left")
        .groupBy(*week_columns)
        .agg(
            F.coalesce(
                F.sum(F.col("_units") * F.col("_days") / month_days), F.lit(0.0)
            ).alias("receipts_units")
        )
    )
    through = (
        Window.partitionBy(*pair)
        .orderBy("week_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    balance = F.col("start_on_hand") + F.sum(
        F.col("receipts_units") - F.col("expected_pos_units")
    ).over(through)
    return receipts.withColumn("projected_on_hand", balance).select(
        *pair,
        "start_date",
        F.col("week_index").cast("int").alias("week_index"),
        "week_start",
        "receipts_units",
        "expected_pos_units",
        "projected_on_hand",
        (F.col("projected_on_hand") < 0).alias("stockout"),
    )


def promotion_overlap(promotion: DataFrame) -> DataFrame:
    """Days each promotion shares with other promotions of the same SKU and account.

    Promotions need a SKU, an account, and an end date on or after the start.
    Per promotion id, SKU and account: ``days`` it runs (windows of one id that
    overlap count once), ``overlap_days`` on which at least one other promotion
    of the same SKU and account is active, and ``active_at_start``, the number
    active on its first day, itself included.  Every such promotion is returned,
    whenever it runs; filter ``overlap_days > 0`` for the conflicts.

    A promotion is two events, its first day and the day after its last.  One
    window per pair turns events into a running count of active promotions and
    of days with several, and the overlap is the difference of the latter
    between a promotion's two events.
    """
    pair = ["sku_id", "key_account_id"]
    own = Window.partitionBy("promotion_id", *pair).orderBy("_from", "_until")
    earlier = F.max("_until").over(own.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        promotion.where(
            F.col("promotion_id").isNotNull()
            & F.col("sku_id").isNotNull()
            & F.col("key_account_id").isNotNull()
            & (F.col("end_date") >= F.col("start_date"))
        )
        .select(
            "promotion_id", *pair, F.col("start_date").alias("_from"),
            F.date_add("end_date", 1).alias("_until"),
        )
        .withColumn("_new", F.coalesce(F.col("_from") > earlier, F.lit(True)).cast("int"))
        .withColumn("_run", F.sum("_new").over(own))
        .groupBy("promotion_id", *pair, "_run")
        .agg(F.min("_from").alias("_from"), F.max("_until").alias("_until"))
    )
    events = runs.select(
        *pair, F.explode(F.create_map("_from", F.lit(1), "_until", F.lit(-1))).alias("_day", "_change")
    )
    by_day = Window.partitionBy(*pair).orderBy("_day")
    events = (
        events.groupBy(*pair, "_day")
        .agg(F.sum("_change").alias("_change"))
        .withColumn("_active", F.sum("_change").over(by_day))
        .withColumn("_length", F.datediff(F.lead("_day").over(by_day), "_day"))
        .withColumn("_shared", F.when(F.col("_active") > 1, F.col("_length")).otherwise(0))
        .withColumn("_before", F.sum("_shared").over(by_day) - F.col("_shared"))
    )
    first = events.select(*pair, F.col("_day").alias("_from"), "_active", F.col("_before").alias("_at_from"))
    last = events.select(*pair, F.col("_day").alias("_until"), F.col("_before").alias("_at_until"))
    return (
        runs.join(first, [*pair, "_from"])
        .join(last, [*pair, "_until"])
        .groupBy("promotion_id", *pair)
        .agg(
            F.sum(F.datediff("_until", "_from")).cast("bigint").alias("days"),
            F.sum(F.col("_at_until") - F.col("_at_from")).cast("bigint").alias("overlap_days"),
            F.min_by("_active", "_from").alias("active_at_start"),
        )
    )


def _days_since_epoch_utc(ts: F.Column) -> F.Column:
    return F.floor(F.unix_seconds(ts) / F.lit(86400))


def pos_late_arrival_report(pos: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per POS week: distinct rows, late rows, resent rows and the longest delay.

    The delay is whole days from ``date_id`` to the UTC date of ``loaded_at``,
    independent of the session time zone.  Resent rows are record ids beyond
    the first for the same SKU, account and week, counted per grain first so
    no distinct count over nullable keys is needed.
    """
    delay = _days_since_epoch_utc(F.col("loaded_at")) - F.unix_date(F.col("date_id"))
    rows = distinct_records(pos).select(
        "date_id", "sku_id", "key_account_id", delay.alias("delay_days")
    )
    per_grain = rows.groupBy("date_id", "sku_id", "key_account_id").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late"),
        F.max("delay_days").alias("max_delay"),
    )
    return per_grain.groupBy("date_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("late").cast("bigint").alias("late_rows"),
        F.sum(F.col("n") - 1).cast("bigint").alias("resent_rows"),
        F.max("max_delay").cast("bigint").alias("max_delay_days"),
    )


def active_pairs_by_month_approx(pos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct selling SKU-account pairs per calendar month.

    HyperLogLog++ sketches merge map-side, so memory per month is fixed by
    ``rsd`` however many pairs there are.  ``weeks_rows`` is exact.
    """
    rows = pos.where((F.col("pos_units") > 0) & F.col("key_account_id").isNotNull())
    return rows.groupBy(
        F.year("date_id").cast("bigint").alias("calendar_year"),
        F.month("date_id").cast("bigint").alias("calendar_month"),
    ).agg(
        F.approx_count_distinct(F.xxhash64("sku_id", "key_account_id"), rsd).cast("bigint").alias(
            "active_pairs"
        ),
        F.count("*").alias("weeks_rows"),
    )


def promotion_lift_actual(
    promotion: DataFrame, pos: DataFrame, base_days: int = 56
) -> DataFrame:
    """Observed POS lift of each promotion against the ``base_days`` before it.

    Each promotion expands into the dates of its base and promotion windows
    and equi-joins POS on SKU, account and date, so the join output is
    bounded by the windows' length rather than by all POS rows of a pair
    times its promotions.  The windows are clipped to the span of POS dates
    (two scalar subqueries), so a promotion with a far-off end date cannot
    expand beyond the data.
    """
    promos = promotion.where(
        F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    )
    first_pos = pos.agg(F.min("date_id")).scalar()
    last_pos = pos.agg(F.max("date_id")).scalar()
    window_start = F.greatest(F.date_sub("start_date", base_days), first_pos)
    window_end = F.least(F.col("end_date"), last_pos)
    days = promos.select(
        "promotion_id",
        "expected_lift_pct",
        "sku_id",
        "key_account_id",
        "start_date",
        F.explode(
            F.when(window_start <= window_end, F.sequence(window_start, window_end)).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("date_id"),
    )
    # A promotion whose window misses every POS date still gets its row.
    days = days.unionByName(
        promos.select(
            "promotion_id", "expected_lift_pct", "sku_id", "key_account_id", "start_date",
            F.lit(None).cast("date").alias("date_id"),
        )
    )
    joined = days.join(
        pos.select("sku_id", "key_account_id", "date_id", "record_id", "pos_units"),
        ["sku_id", "key_account_id", "date_id"],
        "left",
    )
    in_promo = F.col("date_id") >= F.col("start_date")
    matched = F.col("record_id").isNotNull()
    out = joined.groupBy("promotion_id", "expected_lift_pct").agg(
        F.count(F.when(matched & in_promo, 1)).alias("promo_weeks"),
        F.count(F.when(matched & ~in_promo, 1)).alias("base_weeks"),
        F.avg(F.when(in_promo, F.col("pos_units"))).alias("promo_weekly"),
        F.avg(F.when(~in_promo, F.col("pos_units"))).alias("base_weekly"),
    )
    return out.withColumn(
        "observed_lift", ratio_or_null(F.col("promo_weekly"), F.col("base_weekly")) - 1
    )
