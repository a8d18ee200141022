"""Dashboard queries over the star schema: metrics, latest readings, series.

Every limited query takes its rows with a top-k (``orderBy`` then ``limit``,
planned as a per-task top-k and a merge) or a per-group top-k (a row number
filter, planned with a partial group limit before the shuffle), and joins the
few rows it keeps to the city attributes afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart import presets
from obsmart.functions import city_label, dash_if_null, fixed_decimal, format_utc, iso_utc
from obsmart.operators.numbering import number_rows
from obsmart.operators.star import current_attributes, star_join
from obsmart.session import checkpoint_root


def check_limit(limit: int, bounds: tuple[int, int, int], what: str = "limit") -> int:
    """Reject a limit outside the allowed ``(default, low, high)`` range."""
    _, low, high = bounds
    if not isinstance(limit, int) or isinstance(limit, bool) or not low <= limit <= high:
        raise ValueError(f"{what} must be an integer in {low}..{high}, got {limit!r}")
    return limit


def _positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number a small, already limited frame 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as the dashboard serves numbers as floats."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def metrics_report(metrics: DataFrame) -> DataFrame:
    """Mart rows by city name then country (NULLs last), every number a float."""
    stats = ["avg_temp_c", "max_temp_c", "min_temp_c", "avg_humidity_pct", "avg_wind_speed"]
    order = [F.col("city_name").asc_nulls_last(), F.col("country").asc_nulls_last()]
    out = decimals_to_double(metrics).select(
        "city_name",
        "country",
        F.col("total_readings").cast("long").alias("total_readings"),
        *[F.col(c).cast("double").alias(c) for c in stats],
    )
    # One row per (city_name, country): the numbering is over a bounded set of
    # distinct names, which a global order by them handles.
    numbered = number_rows(out, order, "_pos")
    return numbered.select(F.col("_pos").cast("int").alias("position"), *out.columns)


def report_labels(metrics: DataFrame) -> DataFrame:
    """Display texts for the metrics table: fixed decimals and ``name (country)``."""
    return metrics.select(
        "city_name",
        "country",
        city_label("city_name", "country").alias("city_label"),
        F.col("total_readings").cast("string").alias("readings_label"),
        fixed_decimal("avg_temp_c", 1).alias("avg_temp_label"),
        fixed_decimal("max_temp_c", 1).alias("max_temp_label"),
        fixed_decimal("min_temp_c", 1).alias("min_temp_label"),
        fixed_decimal("avg_humidity_pct", 0).alias("humidity_label"),
        fixed_decimal("avg_wind_speed", 1).alias("wind_label"),
    )


def reading_labels(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Display texts for every reading: UTC times, current city label, fixed decimals, conditions."""
    def time(pattern: str) -> Column:
        return dash_if_null(format_utc("reading_timestamp", pattern))

    return star_join(fact, dimension).select(
        "city_id",
        "reading_timestamp",
        time("yyyy-MM-dd HH:mm:ss").alias("time_label"),
        time("yyyy-MM-dd HH:mm").alias("axis_label"),
        city_label("city_name", "country").alias("city_label"),
        fixed_decimal("temp_celsius", 1).alias("temp_label"),
        fixed_decimal("feels_like_celsius", 1).alias("feels_like_label"),
        dash_if_null("humidity_pct").alias("humidity_label"),
        dash_if_null("pressure_hpa").alias("pressure_label"),
        fixed_decimal("wind_speed_m_s", 1).alias("wind_label"),
        F.coalesce("weather_description", "weather_condition", F.lit("-")).alias("condition_label"),
    )


_MEASURES = [
    "temp_celsius",
    "feels_like_celsius",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_m_s",
    "weather_condition",
    "weather_description",
]


def recent_readings(
    fact: DataFrame,
    dimension: DataFrame,
    limit: int = presets.RECENT_READINGS_LIMIT[0],
    city_id: int | None = None,
) -> DataFrame:
    """Newest ``limit`` readings, newest first, ties by ``city_id``.

    ``city_id`` filters to one city when given (the value is bound, not
    interpolated). The top-k runs on the fact alone; only its rows are joined
    to the city's current name and country.
    """
    check_limit(limit, presets.RECENT_READINGS_LIMIT)
    rows = fact if city_id is None else fact.where(F.col("city_id") == F.lit(city_id).cast("long"))
    order = [F.col("reading_timestamp").desc(), F.col("city_id").asc()]
    top = rows.select("city_id", "reading_timestamp", *_MEASURES).orderBy(*order).limit(limit)
    joined = star_join(top, dimension)
    return _positions(joined, order).select(
        F.col("position").cast("int"),
        "reading_timestamp",
        "city_id",
        "city_name",
        "country",
        *_MEASURES,
    )


def _newest_per_city(fact: DataFrame, limit: int) -> DataFrame:
    w = Window.partitionBy("city_id").orderBy(F.col("reading_timestamp").desc())
    return fact.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit)


def recent_readings_per_city(
    fact: DataFrame, dimension: DataFrame, limit: int = presets.RECENT_READINGS_LIMIT[0]
) -> DataFrame:
    """Each city's newest ``limit`` readings, numbered from 1 within the city."""
    check_limit(limit, presets.RECENT_READINGS_LIMIT)
    top = _newest_per_city(fact.select("city_id", "reading_timestamp", *_MEASURES), limit)
    joined = star_join(top, dimension)
    return joined.select(
        "city_id",
        F.col("position").cast("int"),
        "reading_timestamp",
        "city_name",
        "country",
        *_MEASURES,
    )


def city_history_by_name(fact: DataFrame, dimension: DataFrame, limit: int = presets.HISTORY_LIMIT) -> DataFrame:
    """For every current city name, ignoring case: its newest ``limit`` readings.

    Readings of all cities with that lower-cased name mix, newest first, ties by
    ``city_id``; country is not considered. Each city is cut to its own newest
    ``limit`` first, so only those rows meet the dimension.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    cols = ["city_id", "reading_timestamp", "temp_celsius", "humidity_pct", "weather_description"]
    per_city = _newest_per_city(fact.select(*cols), limit).drop("position")
    names = dimension.where(F.col("city_name").isNotNull()).select(
        "city_id", F.lower("city_name").alias("name_key")
    )
    joined = per_city.join(names, "city_id", "inner")
    w = Window.partitionBy("name_key").orderBy(F.col("reading_timestamp").desc(), F.col("city_id").asc())
    top = joined.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit)
    return top.select("name_key", F.col("position").cast("int"), *cols)


def city_history(
    fact: DataFrame, dimension: DataFrame, city_name: str, limit: int = presets.HISTORY_LIMIT
) -> DataFrame:
    """Newest ``limit`` readings of the cities currently named ``city_name``, any case.

    The name is bound as a literal, not interpolated into SQL text.
    """
    key = F.lower(F.lit(city_name))
    names = dimension.where(F.lower("city_name") == key).select("city_id")
    rows = fact.join(names, "city_id", "left_semi")
    order = [F.col("reading_timestamp").desc(), F.col("city_id").asc()]
    top = rows.select("city_id", "reading_timestamp", "temp_celsius", "humidity_pct", "weather_description")
    return _positions(top.orderBy(*order).limit(limit), order).select(
        F.col("position").cast("int"), "reading_timestamp", "temp_celsius", "humidity_pct", "weather_description", "city_id"
    )


def history_lists(history: DataFrame) -> DataFrame:
    """One row per ``name_key`` with its history as an ordered list of structs."""
    item = F.struct(
        F.col("position"),
        F.struct("reading_timestamp", "temp_celsius", "humidity_pct", "weather_description").alias("r"),
    )
    return history.groupBy("name_key").agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda x: x["r"]).alias("history")
    )


def oldest_readings(fact: DataFrame, dimension: DataFrame, limit: int, newest: bool = False) -> DataFrame:
    """The first ``limit`` readings by time, then current name (NULLs last), then id.

    With ``newest`` the latest times come first. The order needs the name, but
    only rows up to the ``limit``-th time can qualify: that time comes from a
    top-k over the time column alone, and just those rows are joined to the
    dimension.
    """
    time = F.col("reading_timestamp")
    by_time = time.desc() if newest else time.asc()
    top = fact.select(time).orderBy(by_time).limit(limit)
    if newest:
        candidates = fact.where(time >= top.agg(F.min(time)).scalar())
    else:
        candidates = fact.where(time <= top.agg(F.max(time)).scalar())
    named = star_join(candidates, dimension, attributes=("city_name", "country"))
    order = [by_time, F.col("city_name").asc_nulls_last(), F.col("city_id").asc()]
    return _positions(named.orderBy(*order).limit(limit), order)


def timeseries_rows(fact: DataFrame, dimension: DataFrame, limit: int = presets.TIMESERIES_LIMIT[0]) -> DataFrame:
    """Flat rows behind the trend chart: the oldest ``limit`` readings."""
    check_limit(limit, presets.TIMESERIES_LIMIT)
    rows = oldest_readings(fact, dimension, limit)
    return rows.select(
        F.col("position").cast("int"),
        "city_id",
        "city_name",
        "reading_timestamp",
        "temp_celsius",
        "feels_like_celsius",
        "humidity_pct",
    )


def star_sample(fact: DataFrame, dimension: DataFrame, limit: int = presets.SAMPLE_LIMIT) -> DataFrame:
    """The first ten readings joined to their city, by time then name."""
    rows = oldest_readings(fact, dimension, limit)
    return rows.select(
        F.col("position").cast("int"),
        "reading_timestamp",
        "city_id",
        "city_name",
        "country",
        "temp_celsius",
        "weather_condition",
    )


def nest_series(rows: DataFrame) -> DataFrame:
    """One row per city of ``rows`` with its points, oldest first.

    ``series_order`` follows each city's first point time, then name (NULLs
    last), then id. The input is already cut to a bounded number of rows.
    """
    point = F.struct(
        F.col("reading_timestamp").alias("ts"), "temp_celsius", "feels_like_celsius", "humidity_pct"
    )
    series = rows.groupBy("city_id", "city_name").agg(
        F.min("reading_timestamp").alias("_first"), F.array_sort(F.collect_list(point)).alias("points")
    )
    order = [F.col("_first").asc(), F.col("city_name").asc_nulls_last(), F.col("city_id").asc()]
    return _positions(series, order, "series_order").select(
        F.col("series_order").cast("int"), "city_id", "city_name", "points"
    )


def serve_timeseries(
    fact: DataFrame, dimension: DataFrame, limit: int = presets.TIMESERIES_LIMIT[0], newest: bool = False
) -> DataFrame:
    """Per-city temperature series over the oldest ``limit`` readings, or the newest."""
    check_limit(limit, presets.TIMESERIES_LIMIT)
    return nest_series(oldest_readings(fact, dimension, limit, newest))


def time_axis(fact: DataFrame) -> DataFrame:
    """Distinct reading times, numbered in ascending order, with cities per time."""
    per_time = fact.groupBy(F.col("reading_timestamp").alias("ts")).agg(
        F.count_distinct("city_id").alias("cities")
    )
    return number_rows(per_time, ["ts"], "position").select("position", "ts", "cities")


def trend_grid(fact: DataFrame, dimension: DataFrame, limit: int = presets.TIMESERIES_LIMIT[0]) -> DataFrame:
    """Every city of the oldest ``limit`` readings against their shared time axis.

    The axis is the sorted distinct times of those rows, at most ``limit``
    values, computed once as a scalar list; each city row expands over it and
    meets its own readings at exactly that time. No fill: a missing reading or
    a NULL temperature gives NULL.
    """
    check_limit(limit, presets.TIMESERIES_LIMIT)
    rows = oldest_readings(fact, dimension, limit).select("city_id", "city_name", "reading_timestamp", "temp_celsius")
    checkpoint_root(fact.sparkSession)
    rows = rows.checkpoint()  # read three times below
    axis = rows.agg(F.array_sort(F.collect_set("reading_timestamp"))).scalar()
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cities = rows.select("city_id", "city_name").distinct().repartition(max(1, parts), "city_id")
    grid = cities.select("city_id", "city_name", F.explode(axis).alias("ts"))
    points = rows.select("city_id", F.col("reading_timestamp").alias("ts"), "temp_celsius")
    return grid.join(F.broadcast(points), ["city_id", "ts"], "left").select("city_id", "city_name", "ts", "temp_celsius")


def freshness_of(fact: DataFrame | None) -> DataFrame:
    """Warehouse status: existence and the newest reading and load times as ISO text."""
    if fact is None:
        spark = SparkSession.getActiveSession()
        return spark.range(1).select(
            F.lit(False).alias("warehouse_exists"),
            F.lit(None).cast("string").alias("latest_reading_ts"),
            F.lit(None).cast("string").alias("latest_processed_at"),
        )
    latest = fact.agg(F.max("reading_timestamp").alias("r"), F.max("processed_at").alias("p"))
    return latest.select(
        F.lit(True).alias("warehouse_exists"),
        iso_utc("r").alias("latest_reading_ts"),
        iso_utc("p").alias("latest_processed_at"),
    )
