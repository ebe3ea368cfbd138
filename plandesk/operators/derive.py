"""Plan derivations: build plan inputs and measures from rules and actuals.

These operators restate, on the user's own tables, the deterministic rules a
planning team uses to seed a plan: assortment, volume tiers, life-cycle
ramps, channel openings, demand events, version seeding, forecast
composition, weeks of supply, weekly spreading and lagged snapshots.  Rule
lists are small parameters and become column expressions or broadcast
lookups; the facts are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plandesk.functions.fiscal import fiscal_fields
from plandesk.functions.numeric import round_half_up
from plandesk.operators._common import ranked_top
from plandesk.sources.schemas import FINANCIAL_VERSIONS

# Budget bias on seeded statistical forecasts: 20 % over actuals in a SKU's
# launch year, 5 % in other years; the other versions are unbiased.
BUDGET_LAUNCH_YEAR_BIAS = 1.20
BUDGET_BIAS = 1.05

# Lagged snapshots without a user forecast: actual x 1.20 in the launch year.
SNAPSHOT_LAUNCH_YEAR_BIAS = 1.20
# Events that lift demand above this were missed by forecasts, which then saw this share.
MISSED_EVENT_LIFT = 2.0
MISSED_EVENT_BIAS = 0.45

# Life-cycle curves, as age in months since launch -> demand multiplier.
#   launch_decay:  0 -> 1.8; 1-2 -> 1.4; 3-5 -> 1.0; 6-11 -> 0.75; from 12, 0.70
#                  if the SKU's volume scale is at least 0.80, otherwise
#                  max(0.35, 0.70 - 0.008 * (age - 11)).
#   launch_steady: 0 -> 1.5; 1-3 -> 1.2; then 1.0.
#   slow_build:    0-2 -> 0.6; 3-5 -> 0.85; 6-11 -> 1.0; then 1.2.
LIFECYCLE_CURVES = ("launch_decay", "launch_steady", "slow_build")


def monthly_actuals(plan: DataFrame, version_id: str = "LATEST_EST") -> DataFrame:
    """Sell-in per pair and calendar month: one version's rows with known sell-in."""
    return plan.where(
        (F.col("version_id") == version_id) & F.col("sell_in_units").isNotNull()
    )


def month_start(year: Column, month: Column) -> Column:
    """First day of a month; NULL (not an error) for a month outside 1-12."""
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def _launch_year_match(year: Column) -> Column:
    return F.coalesce(year == F.year("launch_date"), F.lit(False))


def seed_plan_versions(
    actuals: DataFrame,
    sku: DataFrame,
    versions: Sequence[str] = FINANCIAL_VERSIONS,
    budget_version: str = "BUDGET",
    launch_year_bias: float = BUDGET_LAUNCH_YEAR_BIAS,
    budget_bias: float = BUDGET_BIAS,
) -> DataFrame:
    """Copy each non-zero actual month to every financial version with a biased stat forecast.

    ``stat_forecast_units`` is max(0, sell-in x bias).  The versions are a
    literal array exploded per row, so no join or cross product is needed.
    """
    rows = actuals.where(F.col("sell_in_units") != 0).join(
        sku.select("sku_id", "launch_date"), "sku_id"
    )
    rows = rows.withColumn("version_id", F.explode(F.array(*[F.lit(v) for v in versions])))
    bias = (
        F.when(
            F.col("version_id") == budget_version,
            F.when(_launch_year_match(F.col("fiscal_year")), F.lit(launch_year_bias)).otherwise(
                F.lit(budget_bias)
            ),
        )
        .otherwise(F.lit(1.0))
    )
    return rows.select(
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        "version_id",
        F.greatest(F.lit(0.0), F.col("sell_in_units") * bias).alias("stat_forecast_units"),
    )


def compose_forecast(plan: DataFrame, sku: DataFrame) -> DataFrame:
    """Recompute total units and the dollar measures from components and price.

    Total is max(0, stat + override + promo) with a missing override or promo
    as 0; a missing stat gives NULL (``greatest`` alone would turn it into 0).
    Units round to 1 place and dollars to 2; forecast dollars use the
    unrounded total, the other dollars use rounded units.
    """
    stat = F.col("stat_forecast_units")
    raw = stat + F.coalesce(F.col("manual_override_units"), F.lit(0.0)) + F.coalesce(
        F.col("promo_uplift_units"), F.lit(0.0)
    )
    total = F.when(stat.isNotNull(), F.greatest(F.lit(0.0), raw))
    price = F.col("unit_price")
    rows = plan.join(sku.select("sku_id", "unit_price"), "sku_id")
    return rows.select(
        "record_id",
        round_half_up(total, 1).alias("total_forecast_units"),
        round_half_up(total * price, 2).alias("total_forecast_dollars"),
        round_half_up(round_half_up(F.col("sell_in_units"), 1) * price, 2).alias("sell_in_dollars"),
        round_half_up(round_half_up(F.col("sell_through_units"), 1) * price, 2).alias(
            "sell_through_dollars"
        ),
    )


def _guarded_ratio(numerator: Column, rate: Column, floor: float) -> Column:
    return F.when(
        numerator.isNotNull() & rate.isNotNull(),
        round_half_up(numerator / F.greatest(rate, F.lit(floor)), 2),
    )


def weeks_of_supply(plan: DataFrame, pos: DataFrame) -> DataFrame:
    """Weeks of supply for monthly plan rows and weekly POS rows, labelled by grain.

    Monthly: inventory / max(sell-in / 4, 1).  Weekly: inventory / max(POS
    units, 0.1).  Both round to 2 places and are NULL when an input is.
    """
    inventory = F.col("inventory_on_hand_units")
    monthly = plan.select(
        F.lit("monthly").alias("grain"),
        "record_id",
        _guarded_ratio(inventory, F.col("sell_in_units") / 4, 1.0).alias("weeks_of_supply"),
    )
    weekly = pos.select(
        F.lit("weekly").alias("grain"),
        "record_id",
        _guarded_ratio(inventory, F.col("pos_units"), 0.1).alias("weeks_of_supply"),
    )
    return monthly.unionByName(weekly)


def monthly_to_weekly(
    actuals: DataFrame, sku: DataFrame, weeks_per_month: float = 4.3
) -> DataFrame:
    """Spread monthly actuals into rows for each Monday of the month on or after launch.

    Units are month units / ``weeks_per_month`` rounded to 1 place, so
    monthly totals are not preserved.  Each row carries dollars, the 4-4-5
    fiscal year and week of its Monday and whether its week crosses a month
    end.
    """
    first = month_start(F.col("fiscal_year"), F.col("fiscal_month"))
    first_monday = F.next_day(F.date_sub(first, 1), "Mon")
    mondays = F.sequence(first_monday, F.last_day(first), F.expr("INTERVAL 7 DAYS"))
    rows = (
        actuals.join(sku.select("sku_id", "launch_date", "unit_price"), "sku_id")
        .where(first_monday <= F.last_day(first))
        .withColumn("date_id", F.explode(mondays))
        .where(F.col("launch_date").isNull() | (F.col("date_id") >= F.col("launch_date")))
    )
    units = round_half_up(F.col("sell_in_units") / F.lit(weeks_per_month), 1)
    fields = fiscal_fields(F.col("date_id"))
    return rows.select(
        "sku_id",
        "key_account_id",
        "date_id",
        units.alias("units"),
        round_half_up(units * F.col("unit_price"), 2).alias("dollars"),
        fields["fiscal_year"].alias("fiscal_year"),
        fields["fiscal_week"].alias("fiscal_week"),
        (F.month(F.date_add("date_id", 6)) != F.month("date_id")).alias("is_partial_week"),
    )


def lag_snapshots(
    actuals: DataFrame,
    sku: DataFrame,
    lags: int = 10,
    first_month: tuple[int, int] | None = None,
    last_month: tuple[int, int] | None = None,
    launch_year_bias: float = SNAPSHOT_LAUNCH_YEAR_BIAS,
    forecasts: DataFrame | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Lag-1..``lags`` snapshot rows for every non-zero actual month from launch on.

    Each snapshot is dated on the first of the month ``k`` months before its
    target.  Without ``forecasts`` the forecast is the actual, times
    ``launch_year_bias`` in the SKU's launch year.  In other years, months that
    ``events`` (see :func:`event_uplift`) lifts above ``MISSED_EVENT_LIFT`` were
    not foreseen and have ``MISSED_EVENT_BIAS`` of the actual.  ``forecasts`` (sku_id,
    key_account_id, snapshot_date, fiscal_year, fiscal_month, forecast_units)
    supplies forecasts actually made on each date instead; a missing one
    gives NULL.
    """
    target = month_start(F.col("fiscal_year"), F.col("fiscal_month"))
    t = F.col("fiscal_year") * 12 + F.col("fiscal_month")
    rows = actuals.where(F.col("sell_in_units") != 0)
    if first_month is not None:
        rows = rows.where(t >= first_month[0] * 12 + first_month[1])
    if last_month is not None:
        rows = rows.where(t <= last_month[0] * 12 + last_month[1])
    bias = F.when(_launch_year_match(F.col("fiscal_year")), F.lit(launch_year_bias))
    if events is not None:
        rows = event_uplift(rows, events)
        bias = bias.when(F.col("multiplier") > MISSED_EVENT_LIFT, F.lit(MISSED_EVENT_BIAS))
    rows = (
        rows.join(sku.select("sku_id", "launch_date"), "sku_id")
        .where(F.col("launch_date").isNull() | (target >= F.col("launch_date")))
        .withColumn("_lag", F.explode(F.sequence(F.lit(1), F.lit(lags))))
    )
    out = rows.select(
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        F.concat(F.lit("LAG"), F.col("_lag").cast("string")).alias("version_id"),
        F.add_months(target, -F.col("_lag")).alias("snapshot_date"),
        F.col("sell_in_units").alias("actual_units"),
        (F.col("sell_in_units") * bias.otherwise(F.lit(1.0))).alias("forecast_units"),
    )
    if forecasts is not None:
        keys = ["sku_id", "key_account_id", "fiscal_year", "fiscal_month", "snapshot_date"]
        out = out.drop("forecast_units").join(
            forecasts.select(*keys, "forecast_units"), keys, "left"
        )
    return out


def assortment_rules(spark, rules: Sequence[tuple[str, str | None, str | None]]) -> DataFrame:
    """Rules as a DataFrame of (division_id, channel_type_id, key_account_id)."""
    for division, channel, account in rules:
        if (channel is None) == (account is None):
            raise ValueError(f"rule for {division} must name a channel or an account, not both")
    return spark.createDataFrame(
        list(rules), "division_id STRING, channel_type_id STRING, key_account_id STRING"
    )


def build_assortment(sku: DataFrame, account: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct SKU-account pairs that the rules select.

    A rule gives a division either one named account or every account of a
    channel.  Rules resolve to (division, account) pairs against the account
    dimension first; that small table is broadcast to the SKUs.
    """
    by_account = rules.where(F.col("key_account_id").isNotNull()).join(
        account.select("key_account_id"), "key_account_id"
    )
    by_channel = (
        rules.where(F.col("channel_type_id").isNotNull())
        .drop("key_account_id")
        .join(account.select("key_account_id", "channel_type_id"), "channel_type_id")
    )
    pairs = (
        by_account.select("division_id", "key_account_id")
        .unionByName(by_channel.select("division_id", "key_account_id"))
        .distinct()
    )
    return (
        sku.select("sku_id", "division_id")
        .join(F.broadcast(pairs), "division_id")
        .select("sku_id", "key_account_id")
        .distinct()
    )


def volume_tier_expr(
    rules: Sequence[tuple[int, str, str, float]], sku_id: Column | None = None
) -> tuple[Column, Column]:
    """(scale, priority) columns from ordered id rules; the lowest priority wins.

    A rule is (priority, kind, pattern, scale) with kind ``exact``,
    ``prefix`` or ``substring``; matching is case-sensitive.  The rules fold
    into one CASE expression, so no join is needed.  Unmatched ids get NULL.
    """
    sku_id = F.col("sku_id") if sku_id is None else sku_id
    tests = {"exact": sku_id.__eq__, "prefix": sku_id.startswith, "substring": sku_id.contains}
    scale = priority = None
    for prio, kind, pattern, value in sorted(rules, key=lambda r: r[0]):
        if kind not in tests:
            raise ValueError(f"unknown rule kind {kind!r}")
        cond = tests[kind](F.lit(pattern))
        scale = (F.when(cond, F.lit(float(value))) if scale is None else scale.when(cond, F.lit(float(value))))
        priority = (F.when(cond, F.lit(int(prio))) if priority is None else priority.when(cond, F.lit(int(prio))))
    if scale is None:
        return F.lit(None).cast("double"), F.lit(None).cast("int")
    return scale, priority.cast("int")


def volume_tier(
    sku: DataFrame, rules: Sequence[tuple[int, str, str, float]], default: float = 0.45
) -> DataFrame:
    """A volume scale per SKU from the first matching rule, else ``default``."""
    scale, priority = volume_tier_expr(rules)
    return sku.select(
        "sku_id",
        F.coalesce(scale, F.lit(float(default))).alias("scale"),
        priority.alias("priority"),
    )


def lifecycle_multiplier(curve: str, age: Column, scale: Column) -> Column:
    """Demand multiplier of a named life-cycle curve at ``age`` months (age >= 0)."""
    if curve == "launch_decay":
        late = F.when(scale >= 0.80, F.lit(0.70)).otherwise(
            F.greatest(F.lit(0.35), 0.70 - 0.008 * (age - 11))
        )
        return (
            F.when(age == 0, 1.8)
            .when(age <= 2, 1.4)
            .when(age <= 5, 1.0)
            .when(age <= 11, 0.75)
            .otherwise(late)
        )
    if curve == "launch_steady":
        return F.when(age == 0, 1.5).when(age <= 3, 1.2).otherwise(1.0)
    if curve == "slow_build":
        return F.when(age <= 2, 0.6).when(age <= 5, 0.85).when(age <= 11, 1.0).otherwise(1.2)
    raise ValueError(f"unknown curve {curve!r}; known: {LIFECYCLE_CURVES}")


def lifecycle_ramp(
    grid: DataFrame, sku: DataFrame, curves: dict[str, str], scale: DataFrame | None = None
) -> DataFrame:
    """Age since launch and life-cycle multiplier for each SKU-month of ``grid``.

    ``curves`` maps division id to a curve name; other divisions get 1.0, and
    months before launch get 0.  ``scale`` (sku_id, scale) feeds the decay
    curve's late stage; without it every SKU counts as below 0.80.  SKUs
    without a launch date drop out.
    """
    skus = sku.where(F.col("launch_date").isNotNull()).select("sku_id", "division_id", "launch_date")
    rows = grid.join(skus, "sku_id")
    if scale is not None:
        rows = rows.join(scale.select("sku_id", "scale"), "sku_id", "left")
    else:
        rows = rows.withColumn("scale", F.lit(None).cast("double"))
    age = (F.col("fiscal_year") * 12 + F.col("fiscal_month")) - (
        F.year("launch_date") * 12 + F.month("launch_date")
    )
    rows = rows.withColumn("age", age.cast("bigint"))
    by_division = None
    for division, curve in curves.items():
        value = lifecycle_multiplier(curve, F.col("age"), F.col("scale"))
        cond = F.col("division_id") == division
        by_division = F.when(cond, value) if by_division is None else by_division.when(cond, value)
    multiplier = F.lit(1.0) if by_division is None else by_division.otherwise(F.lit(1.0))
    return rows.select(
        *grid.columns,
        "age",
        F.when(F.col("age") < 0, F.lit(0.0)).otherwise(multiplier).cast("double").alias("multiplier"),
    )


def channel_availability(
    plan: DataFrame,
    sku: DataFrame,
    account: DataFrame,
    openings: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Zero planned units in months before a division opens in a channel.

    ``openings`` is a list of (division_id, channel_type_id, ISO date); a
    pair without an opening is open.  The list becomes one CASE expression.
    """
    rows = plan.join(sku.select("sku_id", "division_id"), "sku_id").join(
        account.select("key_account_id", "channel_type_id"), "key_account_id"
    )
    opens_on = None
    for division, channel, date in openings:
        cond = (F.col("division_id") == division) & (F.col("channel_type_id") == channel)
        when_date = F.to_date(F.lit(date))
        opens_on = F.when(cond, when_date) if opens_on is None else opens_on.when(cond, when_date)
    first = month_start(F.col("fiscal_year"), F.col("fiscal_month"))
    is_open = F.lit(True) if opens_on is None else F.coalesce(first >= opens_on, F.lit(True))
    return rows.select(
        "record_id",
        is_open.alias("is_open"),
        F.when(is_open, F.col("total_forecast_units")).otherwise(F.lit(0.0)).alias("gated_units"),
    )


def event_uplift(grid: DataFrame, events: DataFrame) -> DataFrame:
    """Multiplier per SKU, account and month from the first matching event, else 1.

    ``events`` has priority, sku_id, year, month, multiplier and an
    ``accounts`` array.  Events explode to one row per listed account and
    reduce to the lowest-priority match per key before an equi-join, so the
    grid is joined once and gains no rows.
    """
    keys = ["sku_id", "key_account_id", "fiscal_year", "fiscal_month"]
    best = (
        events.select(
            "sku_id",
            F.explode("accounts").alias("key_account_id"),
            F.col("year").cast("bigint").alias("fiscal_year"),
            F.col("month").cast("bigint").alias("fiscal_month"),
            "priority",
            "multiplier",
        )
        .groupBy(*keys)
        .agg(F.min_by("multiplier", "priority").alias("_multiplier"))
    )
    return grid.join(best, keys, "left").select(
        *grid.columns, F.coalesce("_multiplier", F.lit(1.0)).cast("double").alias("multiplier")
    )


def expand_promotions(
    templates: DataFrame, template_skus: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Dated promotion rows per year, template and SKU, with sequential ids.

    ``templates``: template_order, name, promotion_type, key_account_id,
    start_month, end_month, expected_lift_pct.  ``template_skus``:
    template_order, sku_order, sku_id.  Rows are numbered in year, template,
    SKU order as ``PROMO-0001`` ...: a SKU's number within a year is its
    position among all template SKUs in (template, SKU order, SKU) order, a
    distributed ranking (see :func:`ranked_top`), so a template that lists
    most of the catalogue is never numbered in one task.  A promotion runs
    from day 1 of the first month to day 30 of the last (capped at month 12),
    or day 28 when that month is February.
    """
    per_year = template_skus.agg(F.count("*")).scalar()
    numbered = ranked_top(
        template_skus,
        [F.col("template_order"), F.col("sku_order"), F.col("sku_id")],
        None,
        rank="_pos",
    )
    rows = numbered.join(templates, "template_order").select(
        "*", F.posexplode(F.array(*[F.lit(int(y)) for y in years])).alias("_y_idx", "year")
    )
    number = F.col("_y_idx") * per_year + F.col("_pos")
    end_month = F.least(F.col("end_month"), F.lit(12))
    end_day = F.when(end_month == 2, F.lit(28)).otherwise(F.lit(30))
    return rows.select(
        F.format_string("PROMO-%04d", number.cast("int")).alias("promotion_id"),
        F.concat_ws(" ", F.col("name"), F.col("year").cast("string")).alias("promotion_name"),
        "promotion_type",
        F.make_date(F.col("year"), F.col("start_month"), F.lit(1)).alias("start_date"),
        F.make_date(F.col("year"), end_month, end_day).alias("end_date"),
        "sku_id",
        "key_account_id",
        F.col("expected_lift_pct").cast("double").alias("expected_lift_pct"),
    )


# Defaults for missing baseline drivers: base units per account-month,
# seasonality multiplier and annual division growth.
DEFAULT_ACCOUNT_BASE = 200.0
DEFAULT_SEASONALITY = 1.0
DEFAULT_DIVISION_GROWTH = 0.09


def demand_baseline(
    pairs: DataFrame,
    sku: DataFrame,
    first_month: tuple[int, int],
    last_month: tuple[int, int],
    account_base: DataFrame | None = None,
    seasonality: DataFrame | None = None,
    division_growth: DataFrame | None = None,
    scale: DataFrame | None = None,
    curves: dict[str, str] | None = None,
    account: DataFrame | None = None,
    openings: Sequence[tuple[str, str, str]] | None = None,
    events: DataFrame | None = None,
    base_year: int = 2020,
) -> DataFrame:
    """Monthly baseline units per SKU-account pair from demand drivers.

    units = max(0, account base x volume scale x life-cycle multiplier x
    category seasonality x (1 + division growth) ^ max(0, year - base_year)
    x event multiplier), and 0 in months before launch or before the SKU's
    division opens in the account's channel.

    Drivers are the planners' tables ``account_base`` (key_account_id,
    base_units), ``seasonality`` (category_id, month_multipliers from January)
    and ``division_growth`` (division_id, growth_rate), with ``scale`` (sku_id,
    scale, e.g. from :func:`volume_tier`) and ``events`` (see
    :func:`event_uplift`).  A driver that is missing or null takes its default
    (base 200, growth 0.09, scale and multipliers 1).  ``curves`` maps divisions
    to life-cycle curves; ``openings`` lists channel openings and needs
    ``account``.  SKUs missing from ``sku`` drop out.

    Every driver joins the pairs before these expand into their months, so the
    joins carry one row per pair.
    """
    rows = pairs.select("sku_id", "key_account_id").join(
        sku.select("sku_id", "division_id", "category_id", "launch_date"), "sku_id"
    )
    drivers = [
        (account_base, "key_account_id", "base_units", "double"),
        (seasonality, "category_id", "month_multipliers", "array<double>"),
        (division_growth, "division_id", "growth_rate", "double"),
        (scale, "sku_id", "scale", "double"),
        (account if openings else None, "key_account_id", "channel_type_id", "string"),
    ]
    for driver, key, value, kind in drivers:
        if driver is None:
            rows = rows.withColumn(value, F.lit(None).cast(kind))
        else:
            rows = rows.join(driver.select(key, value), key, "left")
    months = F.sequence(*[F.lit(year * 12 + month) for year, month in (first_month, last_month)])
    rows = (
        rows.withColumn("_t", F.explode(months))
        .withColumn("fiscal_year", F.floor((F.col("_t") - 1) / 12).cast("bigint"))
        .withColumn("fiscal_month", (((F.col("_t") - 1) % 12) + 1).cast("bigint"))
    )
    event = F.lit(1.0)
    if events is not None:
        rows, event = event_uplift(rows, events), F.col("multiplier")

    age = F.col("_t") - (F.year("launch_date") * 12 + F.month("launch_date"))
    life = F.lit(1.0)
    for division, curve in (curves or {}).items():
        value = lifecycle_multiplier(curve, age, F.coalesce("scale", F.lit(0.0)))
        life = F.when(F.col("division_id") == division, value).otherwise(life)
    sold = F.col("launch_date").isNull() | (age >= 0)
    first = month_start(F.col("fiscal_year"), F.col("fiscal_month"))
    for division, channel, date in openings or ():
        closed = (
            (F.col("division_id") == division)
            & (F.col("channel_type_id") == channel)
            & (first < F.to_date(F.lit(date)))
        )
        sold = sold & ~F.coalesce(closed, F.lit(False))
    season = F.get("month_multipliers", F.col("fiscal_month").cast("int") - 1)
    growth = F.pow(
        1 + F.coalesce("growth_rate", F.lit(DEFAULT_DIVISION_GROWTH)),
        F.greatest(F.col("fiscal_year") - base_year, F.lit(0)),
    )
    units = (
        F.coalesce("base_units", F.lit(DEFAULT_ACCOUNT_BASE))
        * F.coalesce("scale", F.lit(1.0))
        * life
        * F.coalesce(season, F.lit(DEFAULT_SEASONALITY))
        * growth
        * event
    )
    return rows.select(
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        F.when(sold, F.greatest(F.lit(0.0), units)).otherwise(F.lit(0.0)).alias("baseline_units"),
    )
