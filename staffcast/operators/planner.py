"""Weekly planner workbooks: from stored cells to long metric rows and rollups.

A planner sheet holds titles in rows 0-2, a ``Week Of:`` header in row 3 whose
cells from column 6 on are week-start dates, and one metric per row below, with
the metric label spread over columns 3-5. Instead of transposing sheets, every
cell is joined to its row label and its column's week, which keeps the work a
pair of equi-joins over the cell table however many workbooks arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.parse import decimal_sql, parse_week_header
from staffcast.operators.windows import by_key

HEADER_ROW = 3
FIRST_METRIC_ROW = 4
LABEL_COLS = (3, 4, 5)
FIRST_WEEK_COL = 6

# Metric families recognised in row labels, as written in the planners.
FAMILIES = [
    "Volume (ACTUAL)",
    "AHT (ACTUAL)",
    "Q2 Time",
    "Q4 Time",
    "Occupancy Rate",
    "STAFFING DIFFERENTIAL",
    "Staffing (ACTUAL/FORECASTED)",
    "Staffing Requirement Adjustment",
    "Staffing Requirement (ACTUAL)",
    "Staffing Requirement (ADJUSTED FORECAST)",
    "Staffing Requirement (ORIGINAL FORECAST)",
    "Staffing Requirement (Variance)",
    "OCC Assumptions",
]
# The six staffing metrics that are added across locations.
STAFFING_METRICS = [
    "Staffing (ACTUAL/FORECASTED)",
    "Staffing Requirement Adjustment",
    "Staffing Requirement (ACTUAL)",
    "Staffing Requirement (ADJUSTED FORECAST)",
    "Staffing Requirement (ORIGINAL FORECAST)",
    "Staffing Requirement (Variance)",
]
LOCATIONS = ["USD", "Global"]
LEVELS = ["L3", "L4", "L5"]
ACCOUNTS = ["OLY", "BOA"]
# The six rollup cells of (location, level).
ROLLUP_CELLS = [
    ("USD", "Combined"),
    ("Global", "Combined"),
    ("Combined", "L3"),
    ("Combined", "L4"),
    ("Combined", "L5"),
    ("Combined", "Combined"),
]


def is_account_planner(file: Column) -> Column:
    return F.lower(file).startswith("csa")


def planner_sources(cells: DataFrame) -> DataFrame:
    """One row per workbook sheet with language code, account flag, kind and media."""
    kind = F.when(
        F.col("sheet").contains("Weekly Planner"),
        F.trim(F.substring_index(F.col("sheet"), "Weekly Planner", -1)),
    )
    return (
        cells.groupBy("file", "sheet")
        .agg(F.count(F.lit(1)).alias("cells"))
        .select(
            "file",
            "sheet",
            F.upper(F.substring("file", 1, 3)).alias("language_code"),
            is_account_planner(F.col("file")).alias("is_csa"),
            kind.alias("planner_kind"),
            F.when(kind.contains("VRI"), F.lit("VIDEO")).when(kind.contains("OPI"), F.lit("OPI")).alias("media"),
            "cells",
        )
    )


def row_labels(cells: DataFrame) -> DataFrame:
    """Label of every metric row: the non-empty label parts joined by one space."""
    text = F.trim("value")
    parts = [F.max(F.when((F.col("col") == c) & (text != ""), text)) for c in LABEL_COLS]
    return (
        cells.where((F.col("row") >= FIRST_METRIC_ROW) & F.col("col").isin(*LABEL_COLS))
        .groupBy("file", "sheet", "row")
        .agg(F.concat_ws(" ", *parts).alias("label"))
    )


def week_columns(cells: DataFrame) -> DataFrame:
    """Week start of every value column, from the header row; undated columns drop out."""
    return (
        cells.where((F.col("row") == HEADER_ROW) & (F.col("col") >= FIRST_WEEK_COL))
        .select("file", "sheet", "col", parse_week_header("value").alias("week_of"))
        .where(F.col("week_of").isNotNull())
        .dropDuplicates(["file", "sheet", "col"])
    )


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _first_contained_sql(label: str, options: list[str]) -> str:
    whens = " ".join(f"WHEN contains({label}, {_sql_str(o)}) THEN {_sql_str(o)}" for o in options)
    return f"CASE {whens} END"


def label_dimensions_sql(label: str = "label") -> dict[str, str]:
    """Metric (the longest family contained), location, level and account of a label; case matters."""
    return {
        "metric": _first_contained_sql(label, sorted(FAMILIES, key=len, reverse=True)),
        "location": f"nullif(regexp_extract({label}, '^(USD|Global|Combined)( |$)', 1), '')",
        "level": _first_contained_sql(label, LEVELS),
        "account": _first_contained_sql(label, ACCOUNTS),
    }


def planner_long(cells: DataFrame) -> DataFrame:
    """One numeric value per sheet row and week, tagged with metric and dimensions."""
    values = (
        cells.where((F.col("row") >= FIRST_METRIC_ROW) & (F.col("col") >= FIRST_WEEK_COL))
        .select("file", "sheet", "row", "col", F.expr(decimal_sql("regexp_replace(`value`, ',', '')")).alias("value"))
        .where(F.col("value").isNotNull())
        .dropDuplicates(["file", "sheet", "row", "col"])
    )
    labels = row_labels(cells)
    dims = label_dimensions_sql("label")
    labelled = labels.selectExpr("*", *[f"{sql} AS {name}" for name, sql in dims.items()]).where("metric IS NOT NULL")
    return (
        values.join(by_key(labelled), ["file", "sheet", "row"])
        .join(by_key(week_columns(cells)), ["file", "sheet", "col"])
        .select(
            "file",
            "sheet",
            "row",
            "col",
            "label",
            "metric",
            "location",
            "level",
            "account",
            "week_of",
            "value",
        )
    )


def location_leaves(long: DataFrame, metrics: list[str]) -> DataFrame:
    """Per-location, per-level rows of phone planners, summed when repeated.

    Account planners, VRI sheets and already combined rows are not leaves.
    """
    return (
        long.where(
            ~is_account_planner(F.col("file"))
            & ~F.col("sheet").contains("VRI")
            & F.col("location").isin(*LOCATIONS)
            & F.col("level").isin(*LEVELS)
            & F.col("account").isNull()
            & F.col("metric").isin(*metrics)
        )
        .groupBy("file", "week_of", "metric", "location", "level")
        .agg(F.sum("value").alias("value"))
    )


def _leaf(metric: str, loc: str, lvl: str) -> Column:
    return F.sum(
        F.when((F.col("metric") == metric) & (F.col("location") == loc) & (F.col("level") == lvl), F.col("value"))
    ).alias(_leaf_name(metric, loc, lvl))


def _leaf_name(metric: str, loc: str, lvl: str) -> str:
    short = {"Volume (ACTUAL)": "vol", "AHT (ACTUAL)": "aht", "OCC Assumptions": "occ"}[metric]
    return f"{short}_{loc}_{lvl}"


def _cell_leaves(loc: str, lvl: str) -> list[tuple[str, str]]:
    locs = LOCATIONS if loc == "Combined" else [loc]
    lvls = LEVELS if lvl == "Combined" else [lvl]
    return [(a, b) for a in locs for b in lvls]


def _wide_leaves(long: DataFrame, metrics: list[str]) -> DataFrame:
    """Per file and week, one column per (metric, location, level) leaf."""
    leaves = location_leaves(long, metrics)
    cols = [_leaf(m, a, b) for m in metrics for a in LOCATIONS for b in LEVELS]
    return leaves.groupBy("file", "week_of").agg(*cols)


def _stack_cells(wide: DataFrame, exprs: list[Column], value_name: str) -> DataFrame:
    stacked = F.stack(
        F.lit(len(ROLLUP_CELLS)),
        *[x for (loc, lvl), e in zip(ROLLUP_CELLS, exprs) for x in (F.lit(loc), F.lit(lvl), e)],
    ).alias("location", "level", value_name)
    return wide.select("file", "week_of", stacked)


def _sum_all(cols: list[Column]) -> Column:
    # Plain ``+`` so that one missing part blanks the total.
    return reduce(lambda a, b: a + b, cols)


def volume_rollup(long: DataFrame) -> DataFrame:
    """Location totals, level totals and a grand total of planned volume."""
    wide = _wide_leaves(long, ["Volume (ACTUAL)"])
    exprs = [
        _sum_all([F.col(_leaf_name("Volume (ACTUAL)", a, b)) for a, b in _cell_leaves(loc, lvl)])
        for loc, lvl in ROLLUP_CELLS
    ]
    return _stack_cells(wide, exprs, "volume")


def _weighted(metric: str, leaves: list[tuple[str, str]]) -> tuple[Column, Column]:
    num = _sum_all([F.col(_leaf_name(metric, a, b)) * F.col(_leaf_name("Volume (ACTUAL)", a, b)) for a, b in leaves])
    den = _sum_all([F.col(_leaf_name("Volume (ACTUAL)", a, b)) for a, b in leaves])
    return num, den


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, F.when(den != 0, den))


def aht_rollup(long: DataFrame) -> DataFrame:
    """Volume-weighted handle time for the six rollup cells.

    The grand total nests the two location totals, as planners compute it.
    """
    metric = "AHT (ACTUAL)"
    wide = _wide_leaves(long, [metric, "Volume (ACTUAL)"])
    loc_parts = {}
    exprs = []
    for loc, lvl in ROLLUP_CELLS[:-1]:
        num, den = _weighted(metric, _cell_leaves(loc, lvl))
        exprs.append(_ratio(num, den))
        if lvl == "Combined":
            loc_parts[loc] = (_ratio(num, den), den)
    (usd_aht, usd_vol), (glb_aht, glb_vol) = loc_parts["USD"], loc_parts["Global"]
    exprs.append(_ratio(usd_aht * usd_vol + glb_aht * glb_vol, usd_vol + glb_vol))
    return _stack_cells(wide, exprs, "aht")


def occ_rollup(long: DataFrame) -> DataFrame:
    """Volume-weighted planned occupancy assumption for the six rollup cells."""
    metric = "OCC Assumptions"
    wide = _wide_leaves(long, [metric, "Volume (ACTUAL)"])
    exprs = [_ratio(*_weighted(metric, _cell_leaves(loc, lvl))) for loc, lvl in ROLLUP_CELLS]
    return _stack_cells(wide, exprs, "occ_assumption")


def staffing_rollup(long: DataFrame) -> DataFrame:
    """USD plus Global for each level and staffing metric; no total across levels."""
    leaves = location_leaves(long, STAFFING_METRICS)
    usd = F.sum(F.when(F.col("location") == "USD", F.col("value")))
    glb = F.sum(F.when(F.col("location") == "Global", F.col("value")))
    return leaves.groupBy("file", "week_of", "level", "metric").agg((usd + glb).alias("value"))


def account_rollup(long: DataFrame) -> DataFrame:
    """Combine the accounts of account planners, weighting by each account's volume."""
    fields = {
        "volume": "Combined {a} Volume (ACTUAL)",
        "aht": "Combined {a} AHT (ACTUAL)",
        "occ_assumption": "OCC Assumptions ({a}):",
        "occupancy_rate": "{a} {a} Occupancy Rate",
        "q4_time": "{a} {a} Q4 Time",
    }
    wanted = [tpl.format(a=a) for tpl in fields.values() for a in ACCOUNTS]
    aggs = [
        F.sum(F.when(F.col("label") == tpl.format(a=a), F.col("value"))).alias(f"{name}_{a}")
        for name, tpl in fields.items()
        for a in ACCOUNTS
    ]
    wide = (
        long.where(is_account_planner(F.col("file")) & F.col("label").isin(*wanted))
        .groupBy("file", "week_of")
        .agg(*aggs)
    )
    vol = {a: F.col(f"volume_{a}") for a in ACCOUNTS}
    total = _sum_all(list(vol.values()))
    out = [
        _ratio(_sum_all([F.col(f"{name}_{a}") * vol[a] for a in ACCOUNTS]), total).alias(name)
        for name in fields
        if name != "volume"
    ]
    return wide.select("file", "week_of", total.alias("volume"), *out)


def planner_slices(long: DataFrame) -> DataFrame:
    """Slices a user can extract from each workbook.

    Account planners offer their accounts; other planners offer every prefix of a
    ``Staffing Requirement (ACTUAL)`` label, such as ``USD L3`` or ``L4``.
    """
    labels = long.select("file", "label").distinct()
    account = F.regexp_extract("label", r"^Combined (.+) Volume \(ACTUAL\)$", 1)
    prefix = F.trim(F.substring_index("label", "Staffing Requirement (ACTUAL)", 1))
    slice_ = F.when(is_account_planner(F.col("file")), F.when(account != "", account)).otherwise(
        F.when(F.col("label").contains("Staffing Requirement (ACTUAL)") & (prefix != ""), prefix)
    )
    return labels.select("file", slice_.alias("slice")).where(F.col("slice").isNotNull()).distinct()


def daily_occ_assumptions(long: DataFrame) -> DataFrame:
    """Weekly planned occupancy spread over the week's seven days.

    VRI sheets have no location, so their values apply to both locations.
    """
    is_vri = F.col("sheet").contains("VRI")
    rows = long.where(
        (F.col("metric") == "OCC Assumptions")
        & F.col("level").isin(*LEVELS)
        & ~is_account_planner(F.col("file"))
        & (is_vri | F.col("location").isin(*LOCATIONS))
    )
    located = rows.select(
        F.upper(F.substring("file", 1, 3)).alias("language_code"),
        F.when(is_vri, F.lit("VIDEO")).otherwise(F.lit("OPI")).alias("media"),
        F.explode(F.when(is_vri, F.array(*[F.lit(x) for x in LOCATIONS])).otherwise(F.array("location"))).alias(
            "location"
        ),
        "level",
        "week_of",
        "value",
    )
    daily = located.select(
        F.explode(F.sequence(F.col("week_of"), F.date_add("week_of", 6))).alias("date"),
        "language_code",
        "media",
        "location",
        "level",
        "value",
    )
    return daily.groupBy("date", "language_code", "media", "location", "level").agg(
        F.avg("value").alias("occ_assumption")
    )


def weekly_wide(long: DataFrame, labels: list[str]) -> DataFrame:
    """Every sheet's metrics side by side: one row per file and week, one column per label.

    ``labels`` fixes the output columns; a label found on two sheets of a workbook
    appears as ``<sheet>: <label>`` so sheets never overwrite each other.
    """
    return long.groupBy("file", "week_of").pivot("wide_label", labels).agg(F.sum("value"))


def wide_labels(long: DataFrame) -> DataFrame:
    """Column key per row label, prefixed with its sheet where a label repeats across sheets."""
    sheets_per_label = long.groupBy("file", "label").agg(F.count_distinct("sheet").alias("n_sheets"))
    return long.join(sheets_per_label, ["file", "label"]).withColumn(
        "wide_label",
        F.when(F.col("n_sheets") > 1, F.concat_ws(": ", "sheet", "label")).otherwise(F.col("label")),
    )
