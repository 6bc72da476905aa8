"""Jobs over the raw ``readings`` table: cleaning, grids, gaps, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.functions import calendar as cal
from heliotrope.operators import cleaning as ops
from heliotrope.operators import grid as grid_ops
from heliotrope.operators import quality, summaries
from heliotrope.operators.dedupe import dedupe_timestamps as dedupe_op
from heliotrope.operators.interpolate import interpolate_linear as interpolate_op
from heliotrope.plans import cleaning as plan
from heliotrope.session import run_dir, write_table
from heliotrope.sources.tables import read_readings

KEY = list(config.KEYS)
MEASURES = list(config.MEASURES)
RAW = list(config.RAW_MEASURES)


def _deduped(spark, data_dir):
    return dedupe_op(read_readings(spark, data_dir))


def dedupe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per installation and timestamp: the latest delivery
    (greatest received_at, then greatest source_file), NaN as null."""
    return _deduped(spark, data_dir).select(*KEY, "ts", *RAW, "received_at")


def average_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel temperature as the probe mean, null when a probe is missing."""
    df = ops.average_probes(_deduped(spark, data_dir))
    return df.select(*KEY, "ts", *config.SENSORS, *config.TARGETS)


def select_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series key, time, the 8 sensors and the two targets."""
    return ops.select_roles(ops.average_probes(_deduped(spark, data_dir)))


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """GHI above 1400 becomes 300, pyranometer above 2000 becomes 500."""
    df = ops.replace_outliers(ops.average_probes(_deduped(spark, data_dir)))
    return df.select(*KEY, "ts", "ghi", "pyranometer")


def clamp_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative rainfall (gauge sentinels) becomes 0; null stays null."""
    return ops.clamp_below(_deduped(spark, data_dir), "rainfall", 0.0).select(*KEY, "ts", "rainfall")


def exclude_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the incomplete years 2016 and 2020 and every year from 2026."""
    return ops.exclude_years(_deduped(spark, data_dir)).select(*KEY, "ts", "ghi")


def format_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and time-of-day text of each reading, wall-clock."""
    return _deduped(spark, data_dir).select(
        *KEY, "ts", cal.date_text("ts").alias("date"), cal.time_text("ts").alias("time"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day of month and 1-based day of year of each reading."""
    parts = cal.calendar_columns("ts")
    return _deduped(spark, data_dir).select(
        *KEY, "ts", *[parts[c].alias(c) for c in ("year", "month", "day", "day_of_year")])


def fractional_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day plus minutes / 60, seconds ignored."""
    return _deduped(spark, data_dir).select(*KEY, "ts", cal.fractional_hour("ts").alias("hour_of_day"))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each reading within its installation, by time."""
    return grid_ops.sort_by_time(_deduped(spark, data_dir).select(*KEY, "ts"))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time and row count of each installation."""
    return grid_ops.series_bounds(read_readings(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the raw readings."""
    return summaries.table_shape(read_readings(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first readings in time order, as stored."""
    cols = [*KEY, "site_id", "ts", *RAW, "received_at", "source_file"]
    order = [F.col("ts"), *[F.col(k) for k in KEY], F.col("received_at"), F.col("source_file")]
    return summaries.preview(read_readings(spark, data_dir).select(*cols), order, n)


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap of more than one step in each installation's record."""
    return grid_ops.find_gaps(read_readings(spark, data_dir).select(*KEY, "ts"))


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5-minute slot from each installation's first reading to its last."""
    return grid_ops.time_grid(read_readings(spark, data_dir).select(*KEY, "ts")).select(*KEY, "ts", "pos")


def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings on the full grid; absent slots are inserted rows."""
    readings = read_readings(spark, data_dir)
    aligned = grid_ops.align_to_grid(dedupe_op(readings), RAW, times=readings)
    return aligned.select(*KEY, "ts", "pos", *RAW, "is_inserted")


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid slot with the 10 measures filled up to 12 cells from each side."""
    readings = read_readings(spark, data_dir)
    filled = plan.filled_grid(plan.deduped_on_grid(readings), readings, full_grid=True)
    return filled.select(*KEY, "ts", *MEASURES, "is_inserted")


def _filled(spark, data_dir):
    readings = read_readings(spark, data_dir)
    return plan.filled_grid(plan.deduped_on_grid(readings), readings)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows that have every sensor and target after filling."""
    return ops.drop_incomplete(_filled(spark, data_dir)).select(*KEY, "ts", *MEASURES, "is_inserted")


def filter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete grid rows from 04:00 to 21:00 inclusive."""
    df = ops.filter_hours(ops.drop_incomplete(_filled(spark, data_dir)))
    return df.select(*KEY, "ts", "ghi", "active_power")


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years present in the complete gap-filled rows, before year filters."""
    return summaries.distinct_years(ops.drop_incomplete(_filled(spark, data_dir)))


def clean_readings_table(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """Cleaned readings as a DataFrame (not written)."""
    return plan.clean_readings(read_readings(spark, data_dir), **kwargs)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired, gap-filled daytime readings on each installation's grid.

    Writes the cleaned table below the work folder and returns it.
    """
    out = run_dir(spark, "clean_readings")
    return write_table(clean_readings_table(spark, data_dir), out)


def calendar_slice(spark: SparkSession, data_dir: str, year: int = 2019, month: int | None = 7,
                   day: int | None = None) -> DataFrame:
    """Cleaned readings of one year, month or day (default July 2019)."""
    df = ops.calendar_slice(clean_readings_table(spark, data_dir), year, month, day)
    return df.select(*KEY, "ts", "ghi", "active_power", "panel_temp")


def tidy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings without calendar helper and text columns."""
    return ops.tidy_columns(clean_readings_table(spark, data_dir))


def monthly_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daytime mean of each repaired measure per installation, year and month."""
    return summaries.monthly_means(clean_readings_table(spark, data_dir))


def daily_profiles(spark: SparkSession, data_dir: str, year: int = 2019, month: int = 7) -> DataFrame:
    """Each measure of one month by day and hour of day, not aggregated."""
    df = ops.calendar_slice(clean_readings_table(spark, data_dir), year, month)
    return summaries.daily_profiles(df)


def fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per installation and measure: grid slots, cells missing before the
    fill, cells the fill closed and cells it left open."""
    readings = read_readings(spark, data_dir)
    repaired = plan.repair(dedupe_op(readings))
    aligned = grid_ops.align_to_grid(repaired, MEASURES, times=readings, reach=config.FILL_LIMIT)
    flagged = aligned.withColumns({f"_had_{i}": F.col(c).isNotNull().cast("long")
                                   for i, c in enumerate(MEASURES)})
    filled = interpolate_op(flagged)
    counts = filled.groupBy(*KEY).agg(
        *[F.sum(f"_had_{i}").alias(f"_b{i}") for i in range(len(MEASURES))],
        *[F.count(c).alias(f"_a{i}") for i, c in enumerate(MEASURES)],
    )
    bounds = grid_ops.series_bounds(readings.select(*KEY, "ts")).select(
        *KEY,
        (F.floor(F.timestamp_diff("MICROSECOND", "first_ts", "last_ts")
                 / F.lit(config.STEP_SECONDS * 1_000_000)) + 1).cast("long").alias("n_slots"))
    per = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"_b{i}").alias("b"), F.col(f"_a{i}").alias("a"))
        for i, c in enumerate(MEASURES)]))
    return (
        bounds.join(counts, KEY)
        .select(*KEY, "n_slots", per.alias("_m"))
        .select(
            *KEY, F.col("_m.measure").alias("measure"), "n_slots",
            (F.col("n_slots") - F.col("_m.b")).cast("long").alias("n_missing"),
            (F.col("_m.a") - F.col("_m.b")).cast("long").alias("n_filled"),
            (F.col("n_slots") - F.col("_m.a")).cast("long").alias("n_left"),
        )
    )


def gap_report_by_install_month(spark: SparkSession, data_dir: str, from_year: int = 2019) -> DataFrame:
    """Monthly completeness per installation: grid slots, present slots and
    runs of missing slots by length (1-12, 13-24, over 24), from ``from_year``."""
    step = config.STEP_SECONDS * 1_000_000
    readings = read_readings(spark, data_dir).select(*KEY, "ts")
    cutoff = cal.year_start(from_year)
    b = grid_ops.series_bounds(readings).select(
        *KEY, "first_ts",
        (F.floor(F.timestamp_diff("MICROSECOND", "first_ts", "last_ts") / F.lit(step)) + 1)
        .cast("long").alias("n_slots"),
        F.greatest(F.lit(0).cast("long"),
                   F.ceil(F.timestamp_diff("MICROSECOND", F.col("first_ts"), cutoff) / F.lit(step)))
        .cast("long").alias("start_pos"),
    )
    b = b.filter(F.col("start_pos") < F.col("n_slots"))
    # Grid slots per month, by arithmetic on the month bounds.
    months = b.withColumn("_m0", F.explode(F.sequence(
        F.date_trunc("month", F.greatest(F.col("first_ts"), cutoff)).cast("timestamp_ntz"),
        F.date_trunc("month", F.timestamp_add("MICROSECOND", (F.col("n_slots") - 1) * F.lit(step),
                                              F.col("first_ts"))).cast("timestamp_ntz"),
        F.expr("INTERVAL 1 MONTH"))))

    def first_k(t):
        return F.greatest(F.lit(0), F.ceil(F.timestamp_diff("MICROSECOND", F.col("first_ts"), t) / F.lit(step)))

    m_end = F.timestamp_add("MONTH", F.lit(1), F.col("_m0"))
    slots = months.select(
        *KEY, F.year("_m0").cast("int").alias("year"), F.month("_m0").cast("int").alias("month"),
        F.greatest(F.lit(0), F.least(first_k(m_end), F.col("n_slots")) - first_k(F.col("_m0")))
        .cast("long").alias("slots"),
    ).filter(F.col("slots") > 0)
    on_grid = (
        readings.distinct().join(b, KEY)
        .withColumn("_off", F.timestamp_diff("MICROSECOND", "first_ts", "ts"))
        .filter((F.col("_off") % F.lit(step) == 0) & (F.col("ts") >= cutoff))
        .withColumn("pos", (F.col("_off") / F.lit(step)).cast("long"))
    )
    present = on_grid.groupBy(*KEY, F.year("ts").cast("int").alias("year"),
                              F.month("ts").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("present"))
    runs = quality.gap_runs(on_grid.select(*KEY, "pos"), b, KEY).join(b.select(*KEY, "first_ts"), KEY)
    run_ts = F.timestamp_add("MICROSECOND", F.col("run_start") * F.lit(step), F.col("first_ts"))
    L = F.col("run_length")
    gaps = runs.groupBy(*KEY, F.year(run_ts).cast("int").alias("year"),
                        F.month(run_ts).cast("int").alias("month")).agg(
        F.count_if(L <= 12).alias("gaps_short"),
        F.count_if((L >= 13) & (L <= 24)).alias("gaps_medium"),
        F.count_if(L > 24).alias("gaps_long"),
    )
    ym = [*KEY, "year", "month"]
    return slots.join(present, ym, "left").join(gaps, ym, "left").select(
        *ym, "slots",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("present", "gaps_short", "gaps_medium", "gaps_long")],
    )


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-installation counts of repeats, conflicting re-sends, off-grid and
    late rows, outliers, rainfall sentinels and missing power."""
    return quality.readings_quality(read_readings(spark, data_dir))


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per installation, in seconds."""
    return quality.lateness_quantiles(read_readings(spark, data_dir))


def upsert_readings(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge readings into a keyed store in batches of arrival time, so each
    installation and timestamp holds its latest delivered values.

    Batch bounds are approximate quantiles of ``received_at``; the result
    does not depend on them, nor on replaying a batch.
    """
    from heliotrope.operators.dedupe import latest_delivery
    from heliotrope.sources.store import merge_latest, read_store

    readings = read_readings(spark, data_dir)
    micros = cal.micros_since_epoch("received_at")
    cuts = readings.select(micros.alias("m")).approxQuantile("m", [i / batches for i in range(1, batches)], 0.01)
    store = f"{run_dir(spark, 'upsert_readings')}/store"
    lo = None
    for hi in list(cuts) + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        merge_latest(spark, store, readings.filter(cond), [*KEY, "ts"], latest_delivery())
        lo = hi
    return read_store(spark, store).select(*readings.columns)
