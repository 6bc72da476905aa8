"""Fleet reports: how panels perform and age, and what the whole fleet will deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.jobs.monitoring import residual_alerts
from heliotrope.operators import monitoring as mo
from heliotrope.plans.cleaning import clean_readings
from heliotrope.session import bounded_broadcast
from heliotrope.sources.tables import read_readings, read_table

HOURS = config.STEP_SECONDS / 3600
# A greater capacity was entered in W instead of kW.
MOST_CAPACITY_KW = 1000.0


def every_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings of all years; years are only left out for training."""
    return clean_readings(read_readings(spark, data_dir), years=(), from_year=None)


def capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installations with their capacity in kW."""
    kw = F.when(F.col("capacity_kw") > MOST_CAPACITY_KW, F.col("capacity_kw") / 1000).otherwise(F.col("capacity_kw"))
    return read_table(spark, data_dir, "installations").withColumn("capacity_kw", kw)


def _ratio(part, whole):
    return F.when(whole != 0, part / whole)


def panel_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance ratio of each installation and its change on the same month a year earlier.

    The ratio is the energy delivered for each kWh that the capacity would give in full sun.  Equal months are
    compared, since heat lowers the ratio every summer; without an earlier one the change is null."""
    monthly = every_year(spark, data_dir).groupBy("install_id", "year", "month").agg(
        (F.sum("active_power") * HOURS).alias("energy_kwh"), (F.sum("ghi") / 1000 * HOURS).alias("insolation_kwh_m2"))
    monthly = monthly.join(capacities(spark, data_dir).select("install_id", "capacity_kw"), "install_id", "left").withColumn(
        "performance_ratio", _ratio(F.col("energy_kwh"), F.col("capacity_kw") * F.col("insolation_kwh_m2"))).drop("capacity_kw")
    # Each month also speaks for the one a year on, so one grouping pairs them without a second pass over the readings.
    here = F.struct("energy_kwh", "insolation_kwh_m2", "performance_ratio")
    told = monthly.select("install_id", "month", F.inline(F.array(
        F.struct("year", here.alias("now"), F.lit(None).cast("double").alias("earlier")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("struct<energy_kwh:double,insolation_kwh_m2:double,performance_ratio:double>").alias("now"),
                 F.col("performance_ratio").alias("earlier")))))
    both = told.groupBy("install_id", "year", "month").agg(F.first("now", True).alias("now"), F.max("earlier").alias("earlier"))
    return both.filter("now is not null").select(
        "install_id", "year", "month", "now.*", (_ratio(F.col("now.performance_ratio"), F.col("earlier")) - 1).alias("change_on_year"))


def technology_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and performance ratio by panel technology and mount; large installations and long records weigh more."""
    totals = every_year(spark, data_dir).groupBy("install_id").agg(F.sum("active_power").alias("power"), F.sum("ghi").alias("ghi"))
    out = totals.join(capacities(spark, data_dir), "install_id").groupBy("technology", "mount").agg(
        F.count("*").alias("n_installations"), (F.sum("power") * HOURS).alias("energy_kwh"),
        (F.sum(F.col("capacity_kw") * F.col("ghi")) / 1000 * HOURS).alias("expected_kwh"))
    return out.withColumn("performance_ratio", _ratio(F.col("energy_kwh"), F.col("expected_kwh")))


def fleet_power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast power of the whole fleet at each moment in UTC.

    Forecasts are for wall-clock times at their sites, which differ in offset.  Installations without a forecast for a
    moment add nothing to it; ``capacity_kw`` tells how much of the fleet is covered."""
    power = mo.latest_forecasts(read_table(spark, data_dir, "forecasts").filter("variable = 'active_power' and horizon_steps = 0"))
    offsets = read_table(spark, data_dir, "sites").select("site_id", "utc_offset_min")
    where = capacities(spark, data_dir).join(bounded_broadcast(offsets), "site_id").select("install_id", "capacity_kw", "utc_offset_min")
    return power.filter("predicted is not null").join(where, "install_id").withColumn(
        "target_utc", F.timestamp_add("MINUTE", -F.col("utc_offset_min"), F.col("target_ts"))).groupBy("target_utc").agg(
        F.count("*").alias("n_installations"), F.sum("capacity_kw").alias("capacity_kw"), F.sum("predicted").alias("predicted_kw"))


def energy_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy, forecast energy and alerts of each installation, each site and the whole fleet (id 0).

    ``compared_kwh`` is the measured energy at just those times that have a forecast, so that it can be held against
    ``forecast_kwh``.  Days are those of the site's own clock.  Rows are added up by installation and day first;
    sites and the fleet are sums of these."""
    power = mo.latest_forecasts(read_table(spark, data_dir, "forecasts").filter("variable = 'active_power' and horizon_steps = 0"))
    power = power.filter("predicted is not null").select("install_id", F.col("target_ts").alias("ts"), "predicted")
    met = F.when(F.col("predicted").isNotNull(), F.col("active_power"))
    measured = every_year(spark, data_dir).select("install_id", "ts", "active_power").join(power, ["install_id", "ts"], "left").groupBy(
        "install_id", F.to_date("ts").alias("day")).agg(
        F.lit(1).alias("n_installations"), F.sum("active_power").alias("energy"), F.sum(met).alias("compared"),
        F.sum("predicted").alias("forecast"), F.lit(0).alias("n_alerts"))
    nothing = F.lit(None).cast("double")
    alerts = residual_alerts(spark, data_dir).groupBy("install_id", F.to_date("target_ts").alias("day")).agg(F.count("*").alias("n_alerts")).select(
        "install_id", "day", F.lit(0).alias("n_installations"), nothing.alias("energy"), nothing.alias("compared"), nothing.alias("forecast"), "n_alerts")
    sites = read_table(spark, data_dir, "installations").select("install_id", "site_id")
    levels = F.inline(F.array(*[F.struct(F.lit(level).alias("level"), i.alias("id")) for level, i in (
        ("installation", F.col("install_id")), ("site", F.col("site_id")), ("fleet", F.lit(0).cast("long")))]))
    rows = measured.unionByName(alerts).join(sites, "install_id", "left").select("*", levels).filter("id is not null")
    kwh = [(F.coalesce(F.sum(c), F.lit(0.0)) * HOURS).alias(f"{c}_kwh") for c in ("energy", "compared", "forecast")]
    return rows.groupBy("level", "id", "day").agg(F.sum("n_installations").alias("n_installations"), *kwh, F.sum("n_alerts").alias("n_alerts"))


def forecast_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and spread of what current forecasts miss, by installation, variable, horizon and model version.

    Actuals are cleaned readings of delivered rows, filled cells included; grid rows without a delivery are none."""
    actual = F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("actual")) for c in config.TARGETS]))
    measured = every_year(spark, data_dir).filter(~F.col("is_inserted")).select("install_id", F.col("ts").alias("target_ts"), actual)
    latest = mo.latest_forecasts(read_table(spark, data_dir, "forecasts")).filter("predicted is not null")
    return latest.join(measured, ["install_id", "variable", "target_ts"]).withColumn("residual", F.col("actual") - F.col("predicted")).groupBy(
        "install_id", "variable", "horizon_steps", "model_version", F.year("target_ts").alias("year"), F.month("target_ts").alias("month")).agg(
        F.count("*").alias("n"), F.avg("residual").alias("mean_residual"), F.stddev_samp("residual").alias("residual_std"))
