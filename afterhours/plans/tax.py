"""Tax receipt analyses: inflation adjustment, yearly and monthly series, and the pandemic shortfall.

The shortfall compares receipts with a trend fitted on pre-2020 rows
(:mod:`afterhours.operators.trend`) and sums the gap since March 2020.  All
sums over a group follow the reports' rule that one missing input makes the
sum missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterhours import presets
from afterhours.functions import temporal as tm
from afterhours.functions.missing import millions, percent_change, strict_sum
from afterhours.operators.relational import first_per_group
from afterhours.operators.trend import NothingToFit, OlsModel, factor, fit_ols, numeric
from afterhours.sources.tables import Tables

TREND_LABEL = "Pre.Pandemic.Trend"
ACTUAL_LABEL = "Actual"


def inflation_factor(year: Column, factors: Mapping[int, float]) -> Column:
    """Factor for a calendar year from a fixed table; NULL for years without one."""
    table = F.create_map(*[v for y, f in sorted(factors.items()) for v in (F.lit(y), F.lit(float(f)))])
    return F.when(year.isNotNull(), F.try_element_at(table, year))


# ---------------------------------------------------------------------------
# Wage tax by sector
# ---------------------------------------------------------------------------


def prepare_wage(wage_tax: DataFrame, factors: Mapping[int, float] = presets.WAGE_FACTORS_2023) -> DataFrame:
    """One adjusted row per (fiscal_year, fiscal_quarter, sector): the latest date, ties to lowest rowid."""
    d = tm.parse_date(F.col("date"))
    rows = wage_tax.withColumn("__d", d)
    latest_first = [F.col("__d").isNull(), -F.unix_date(F.col("__d")), F.col("rowid")]
    one = first_per_group(rows, ["fiscal_year", "fiscal_quarter", "sector"], latest_first)
    year = F.year(F.col("__d"))
    return one.select(
        "fiscal_year", "fiscal_quarter", "sector", "date", year.alias("year"), F.month(F.col("__d")).alias("month"),
        (F.col("total") * inflation_factor(year, factors)).alias("total"),
    )


def fit_wage_trend(prepared: DataFrame, before_year: int = 2020) -> OlsModel:
    """total ~ factor(fiscal_quarter) + year + sector on rows before ``before_year``."""
    train = prepared.where((F.col("year") < before_year) & F.col("total").isNotNull())
    return fit_ols(train, "total", [factor("fiscal_quarter"), numeric("year"), factor("sector")])


def score_wage(wage_tax: DataFrame) -> DataFrame:
    """Prepared rows with their trend; fails if a sector has no training rows, whatever is selected later."""
    prepared = prepare_wage(wage_tax)
    model = fit_wage_trend(prepared)
    unseen = prepared.where(~F.col("sector").isin(model.levels["sector"])).select("sector").first()
    if unseen:
        raise ValueError(f"no rows before 2020 to fit a trend on for sector {unseen.sector!r}")
    return model.score(prepared)


def _actual_trend(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        strict_sum("total").alias("actual"), F.sum("pred").alias("trend"),
        F.first("year").alias("year"), F.first("month").alias("month"),
    )


def _long_form(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    long = agg.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit(ACTUAL_LABEL).alias("variable"), F.col("actual").alias("value")),
            F.struct(F.lit(TREND_LABEL).alias("variable"), F.col("trend").alias("value")),
        )).alias("__v"),
    )
    return long.select(*keys, F.col("__v.variable").alias("variable"), F.col("__v.value").alias("value"),
                       millions(F.col("__v.value")).alias("value_m"))


def _since_march_2020(year: Column, month: Column) -> Column:
    return ((year == 2020) & (month >= 3)) | (year > 2020)


def wage_prepare(spark: SparkSession, data_dir: str,
                 factors: Mapping[int, float] = presets.WAGE_FACTORS_2023) -> DataFrame:
    """One inflation-adjusted wage-tax row per fiscal year, quarter and sector (2023 dollars by default)."""
    return prepare_wage(Tables(spark, data_dir).wage_tax, factors)


def wage_series(spark: SparkSession, data_dir: str,
                sectors: Sequence[str] = presets.HOSPITALITY_SECTORS,
                factors: Mapping[int, float] = presets.WAGE_FACTORS_2023) -> DataFrame:
    """Adjusted wage-tax millions per period for the hospitality sectors."""
    prepared = prepare_wage(Tables(spark, data_dir).wage_tax, factors).where(F.col("sector").isin(list(sectors)))
    return prepared.groupBy("date", "sector").agg(millions(strict_sum("total")).alias("millions"))


def wage_by_year(spark: SparkSession, data_dir: str,
                 sectors: Sequence[str] = presets.HOSPITALITY_SECTORS,
                 factors: Mapping[int, float] = presets.WAGE_FACTORS_2023) -> DataFrame:
    """Adjusted yearly wage-tax millions, one column per sector (sorted by name), for the report's table.

    A (year, sector) cell is missing when the sector has no row that year or any of
    its rows lacks an amount.  The sector values are given to the pivot, so Spark
    needs no extra pass to find them, and the pivot runs on the already aggregated
    (year, sector) rows.
    """
    prepared = prepare_wage(Tables(spark, data_dir).wage_tax, factors).where(F.col("sector").isin(list(sectors)))
    per_sector = prepared.groupBy("year", "sector").agg(millions(strict_sum("total")).alias("millions"))
    return per_sector.groupBy("year").pivot("sector", sorted(sectors)).agg(F.first("millions"))


def wage_series_2021_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitality wage-tax millions in 2021 dollars, with the earlier report's factors (2022 has none)."""
    return wage_series(spark, data_dir, factors=presets.WAGE_FACTORS_2021)


def wage_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the pre-2020 wage-tax trend (quarter, year and sector terms)."""
    model = fit_wage_trend(prepare_wage(Tables(spark, data_dir).wage_tax))
    return model.summary(spark)


def wage_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared wage-tax row with its pre-2020 trend prediction."""
    scored = score_wage(Tables(spark, data_dir).wage_tax)
    return scored.select("fiscal_year", "fiscal_quarter", "sector", "date", "year", "total", "pred")


def wage_vs_trend(spark: SparkSession, data_dir: str, from_year: int = 2018) -> DataFrame:
    """Actual and trend wage-tax receipts per period and sector from ``from_year``, long form."""
    scored = score_wage(Tables(spark, data_dir).wage_tax).where(F.col("year") >= from_year)
    return _long_form(_actual_trend(scored, ["date", "sector"]), ["date", "sector"])


def wage_shortfall(spark: SparkSession, data_dir: str, from_year: int = 2020) -> DataFrame:
    """Quarterly actual minus trend per sector from ``from_year``; a loss is negative."""
    scored = score_wage(Tables(spark, data_dir).wage_tax).where(F.col("year") >= from_year)
    agg = _actual_trend(scored, ["date", "sector"])
    loss = F.col("actual") - F.col("trend")
    return agg.select("date", "sector", loss.alias("loss"), millions(loss).alias("value_m"))


def _shortfall_pct(scored: DataFrame, keys: Sequence[str], from_year: int) -> DataFrame:
    agg = _actual_trend(scored.where(F.col("year") >= from_year), keys)
    return agg.select(*keys, "actual", "trend", percent_change(F.col("actual"), F.col("trend")).alias("pct_diff"))


def wage_shortfall_pct(spark: SparkSession, data_dir: str, from_year: int = 2020) -> DataFrame:
    """Quarterly gap to trend as a percentage of trend, per sector, from ``from_year``."""
    return _shortfall_pct(score_wage(Tables(spark, data_dir).wage_tax), ["date", "sector"], from_year)


def sector_comparison(spark: SparkSession, data_dir: str,
                      sectors: Sequence[str] = presets.COMPARISON_SECTORS, from_year: int = 2020) -> DataFrame:
    """The percentage gap for the comparison sectors; the trend is fitted on all sectors first."""
    scored = score_wage(Tables(spark, data_dir).wage_tax)
    return _shortfall_pct(scored, ["date", "sector"], from_year).where(F.col("sector").isin(list(sectors)))


def wage_total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed gap to trend since March 2020 for every sector, in millions."""
    agg = _actual_trend(score_wage(Tables(spark, data_dir).wage_tax), ["date", "sector"])
    kept = agg.where(_since_march_2020(F.col("year"), F.col("month")))
    loss = (F.col("actual") - F.col("trend")).alias("loss")
    return kept.select("sector", loss).groupBy("sector").agg(millions(strict_sum("loss")).alias("loss_millions"))


# ---------------------------------------------------------------------------
# Amusement tax
# ---------------------------------------------------------------------------


def prepare_amusement(collections: DataFrame, name: str = "amusement",
                      factors: Mapping[int, float] = presets.AMUSEMENT_FACTORS_2023) -> DataFrame:
    """Rows of one tax (exact name), adjusted for inflation; repeated rows are kept."""
    d = tm.parse_date(F.col("date"))
    year = F.year(d)
    return collections.where(F.col("name") == name).select(
        "rowid", "date", year.alias("year"), F.month(d).alias("month"),
        (F.col("total") * inflation_factor(year, factors)).alias("total"),
    )


def fit_amusement_trend(prepared: DataFrame, before_year: int = 2020) -> OlsModel:
    """total ~ factor(month) + year on rows before ``before_year``."""
    train = prepared.where((F.col("year") < before_year) & F.col("total").isNotNull())
    return fit_ols(train, "total", [factor("month"), numeric("year")])


def score_amusement(collections: DataFrame) -> DataFrame:
    prepared = prepare_amusement(collections)
    return fit_amusement_trend(prepared).score(prepared)


def amusement_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly amusement-tax collections in 2023 dollars."""
    return prepare_amusement(Tables(spark, data_dir).tax_collections)


def amusement_series(spark: SparkSession, data_dir: str,
                     factors: Mapping[int, float] = presets.AMUSEMENT_FACTORS_2023) -> DataFrame:
    """Monthly amusement-tax millions (2023 dollars by default)."""
    rows = prepare_amusement(Tables(spark, data_dir).tax_collections, factors=factors)
    return rows.groupBy("date").agg(millions(strict_sum("total")).alias("millions"))


def amusement_by_year(spark: SparkSession, data_dir: str,
                      factors: Mapping[int, float] = presets.AMUSEMENT_FACTORS_2023) -> DataFrame:
    """Yearly amusement-tax millions (2023 dollars by default)."""
    rows = prepare_amusement(Tables(spark, data_dir).tax_collections, factors=factors)
    return rows.groupBy("year").agg(millions(strict_sum("total")).alias("millions"))


def amusement_series_2021_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly amusement-tax millions in 2021 dollars, with the earlier report's factors (2023 on has none)."""
    return amusement_series(spark, data_dir, factors=presets.AMUSEMENT_FACTORS_2021)


def amusement_by_year_2021_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly amusement-tax millions in 2021 dollars, with the earlier report's factors (2023 on has none)."""
    return amusement_by_year(spark, data_dir, factors=presets.AMUSEMENT_FACTORS_2021)


def amusement_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the pre-2020 amusement-tax trend (month and year terms)."""
    return fit_amusement_trend(prepare_amusement(Tables(spark, data_dir).tax_collections)).summary(spark)


def amusement_vs_trend(spark: SparkSession, data_dir: str, from_year: int = 2018) -> DataFrame:
    """Actual and trend amusement-tax collections per month from ``from_year``, long form."""
    scored = score_amusement(Tables(spark, data_dir).tax_collections).where(F.col("year") >= from_year)
    return _long_form(_actual_trend(scored, ["date"]), ["date"])


def amusement_shortfall(spark: SparkSession, data_dir: str, from_year: int = 2020) -> DataFrame:
    """Monthly actual minus trend from ``from_year``; a loss is negative."""
    scored = score_amusement(Tables(spark, data_dir).tax_collections).where(F.col("year") >= from_year)
    agg = _actual_trend(scored, ["date"])
    loss = F.col("actual") - F.col("trend")
    return agg.select("date", loss.alias("loss"), millions(loss).alias("value_m"))


def amusement_shortfall_pct(spark: SparkSession, data_dir: str, from_year: int = 2020) -> DataFrame:
    """Monthly gap to trend as a percentage of trend from ``from_year``."""
    return _shortfall_pct(score_amusement(Tables(spark, data_dir).tax_collections), ["date"], from_year)


def amusement_total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed amusement-tax gap to trend since March 2020, one row, in millions."""
    agg = _actual_trend(score_amusement(Tables(spark, data_dir).tax_collections), ["date"])
    kept = agg.where(_since_march_2020(F.col("year"), F.col("month")))
    loss = (F.col("actual") - F.col("trend")).alias("loss")
    return kept.select(loss).agg(millions(strict_sum("loss")).alias("loss_millions"))


# ---------------------------------------------------------------------------
# Wide workbook of monthly wage-tax receipts
# ---------------------------------------------------------------------------

WIDE_ID = "date"
WIDE_TOTAL = "total"


def _sector_columns(wide: DataFrame) -> list[str]:
    return [c for c in wide.columns if c not in (WIDE_ID, WIDE_TOTAL)]


def _long_sectors(wide: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per value column, labelled with the column's name, which may hold dots."""
    cells = F.array(*[F.struct(F.lit(c).alias("sector"), F.col(f"`{c}`").alias("value")) for c in columns])
    return wide.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.*")


def wide_tax_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted millions per period and sector column (the all-sector total excluded)."""
    wide = Tables(spark, data_dir).wage_wide
    sectors = _sector_columns(wide)
    long = _long_sectors(wide, [WIDE_ID], sectors)
    return long.groupBy(WIDE_ID, "sector").agg(millions(strict_sum("value")).alias("millions"))


def wide_tax_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted yearly millions, one column per sector plus the total."""
    wide = Tables(spark, data_dir).wage_wide
    values = sorted(_sector_columns(wide)) + [WIDE_TOTAL]
    return wide.groupBy(F.year(WIDE_ID).alias("year")).agg(
        *[millions(strict_sum(f"`{c}`")).alias(c) for c in values])


def period_label(d: Column) -> Column:
    """``before``: April 2019 to February 2020; ``after``: March 2020 to December 2021."""
    y, m = F.year(d), F.month(d)
    before = ((y == 2019) & (m > 3)) | ((y == 2020) & (m < 3))
    after = ((y == 2020) & (m >= 3)) | (y == 2021)
    return F.when(before, F.lit("before")).when(after, F.lit("after"))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts in the pandemic period against the year before, per column with percentage change."""
    wide = Tables(spark, data_dir).wage_wide
    values = _sector_columns(wide) + [WIDE_TOTAL]
    long = wide.withColumn("__period", period_label(F.col(WIDE_ID))).where(F.col("__period").isNotNull())
    long = _long_sectors(long, ["__period"], values)

    def period_sum(p: str) -> Column:
        inside = F.col("__period") == p
        complete = F.count(F.when(inside, F.col("value"))) == F.count(F.when(inside, F.lit(1)))
        return millions(F.when(complete, F.sum(F.when(inside, F.col("value")))))

    agg = long.groupBy("sector").agg(period_sum("before").alias("before_m"), period_sum("after").alias("after_m"))
    return agg.withColumn("pct_change", F.round(percent_change(F.col("after_m"), F.col("before_m")), 2))


def recovery_timeline(spark: SparkSession, data_dir: str, since: str = "2020-03-01") -> DataFrame:
    """When each sector's wage tax and the amusement tax first returned to trend, and since when they have stayed there.

    Counts the dates from ``since`` on that have a gap to trend.  ``recovered_since`` starts the last
    unbroken run of dates at or above trend; it is missing if the latest date is below.
    """
    wage = wage_shortfall(spark, data_dir).select(F.lit("wage").alias("tax"), F.col("sector").alias("series"), "date", "loss")
    amusement = amusement_shortfall(spark, data_dir).select(F.lit("amusement").alias("tax"), F.lit("amusement").alias("series"), "date", "loss")
    rows = wage.unionByName(amusement).withColumn("date", F.to_date("date")).where(
        F.col("loss").isNotNull() & (F.col("date") >= F.lit(since).cast("date")))
    reached = F.col("loss") >= 0
    last_below = F.max(F.when(~reached, F.col("date"))).over(Window.partitionBy("tax", "series"))
    stayed = reached & (F.col("__below").isNull() | (F.col("date") > F.col("__below")))
    return rows.withColumn("__below", last_below).groupBy("tax", "series").agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(reached).alias("recovered"),
        F.min(F.when(reached, F.col("date"))).alias("first_recovered"), F.min(F.when(stayed, F.col("date"))).alias("recovered_since"))


def trend_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the wage-tax and amusement-tax trends fit the years before 2020; a tax without such rows has none."""
    t = Tables(spark, data_dir)
    trends = {"wage": (fit_wage_trend, prepare_wage(t.wage_tax)), "amusement": (fit_amusement_trend, prepare_amusement(t.tax_collections))}
    rows = []
    for name, (fit, prepared) in trends.items():
        try:
            m = fit(prepared)
        except NothingToFit:
            continue
        terms, left = m.n - m.df_residual - 1, m.df_residual
        unexplained = None if m.r_squared is None else 1 - m.r_squared
        adjusted = None if unexplained is None or left <= 0 else 1 - unexplained * (m.n - 1) / left
        f = None if not unexplained or left <= 0 or terms <= 0 else (m.r_squared / terms) / (unexplained / left)
        rows.append((name, m.n, terms, left, *(None if v is None else float(v) for v in (m.r_squared, adjusted, m.sigma, f))))
    return spark.createDataFrame(rows, "model string, n long, df_model long, df_residual long, r_squared double, "
                                       "adj_r_squared double, residual_error double, f_statistic double")
