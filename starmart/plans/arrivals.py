"""Questions answered over the arrivals fact and the current record versions.

Every grouped count here runs as a partial (map-side) aggregate followed by a
final aggregate, so a port or state holding a large share of the rows adds one
partial row per task rather than a hot shuffle partition.  Windows are only
applied after aggregation, where a partition holds one row per day or per port.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.codes import double_to_int
from starmart.functions.dates import mmddyyyy_date, sas_date
from starmart.operators.joins import broadcast_if_small
from starmart.sqltext import (
    CATALOG_AND_CODES,
    FACT_ARRIVALS_CTE,
    LATEST_CTE,
    PORT_CITIES_CTE,
    with_ctes,
)


def arrivals_by_month_and_port(fact: DataFrame) -> DataFrame:
    """Fact rows per (year, month, port code); nulls form their own groups."""
    return fact.groupBy("year", "month", "city_code").agg(F.count(F.lit(1)).alias("arrivals"))


def arrivals_by_citizenship(fact: DataFrame, code_country: DataFrame) -> DataFrame:
    """Fact rows per citizenship code, with the country label and the share of all rows."""
    counts = fact.groupBy("country_code_cit").agg(F.count(F.lit(1)).alias("arrivals"))
    labels = broadcast_if_small(
        code_country.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.min("country").alias("country"))
    )
    total = counts.select(F.sum("arrivals")).scalar()
    joined = counts.join(labels, counts["country_code_cit"] == labels["code"], "left")
    return joined.select(
        "country_code_cit",
        "country",
        "arrivals",
        (F.col("arrivals") / total).alias("share"),
    )


def arrivals_visa_mode_cube(fact: DataFrame) -> DataFrame:
    """Counts by visa and transport mode for every grouping set, with roll-up flags."""
    return fact.cube("visa", "transportation").agg(
        F.grouping("visa").cast("boolean").alias("visa_all"),
        F.grouping("transportation").cast("boolean").alias("transport_all"),
        F.count(F.lit(1)).alias("arrivals"),
    ).select("visa", "transportation", "visa_all", "transport_all", "arrivals")


def stays(fact: DataFrame) -> DataFrame:
    """``(visa, stay)`` for fact rows with both dates and a non-negative stay in days."""
    stay = F.datediff("departure_date", "arrival_date")
    return fact.where(
        F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()
    ).select("visa", stay.alias("stay")).where(F.col("stay") >= 0)


def stay_length_by_visa(fact: DataFrame) -> DataFrame:
    """Stay length per visa group: count, mean and exact nearest-rank median and 90th percentile.

    ``percentile_disc`` keeps a value-to-count map per group and merges it
    map-side, so its state grows with the number of distinct stay lengths (a
    few hundred days), not with the rows.
    """
    return stays(fact).groupBy("visa").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY stay)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY stay)").cast("int").alias("p90_days"),
    )


def stay_length_by_country(fact: DataFrame, code_country: DataFrame) -> DataFrame:
    """Stay length per country of citizenship: count, mean and nearest-rank median and 90th percentile."""
    stay = F.datediff("departure_date", "arrival_date")
    rows = fact.where(F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()).select(
        "country_code_cit", stay.alias("stay")
    ).where(F.col("stay") >= 0)
    stats = rows.groupBy("country_code_cit").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY stay)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY stay)").cast("int").alias("p90_days"),
    )
    labels = broadcast_if_small(
        code_country.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("country").alias("country"))
    )
    return stats.join(labels, stats["country_code_cit"] == labels["code"], "left").select(
        "country_code_cit", "country", "stays", "mean_days", "median_days", "p90_days"
    )


def overstay_flags(latest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Current records with an admitted-until date, flagged when they left late or stayed past it.

    ``data_end``, the last converted arrival date of all rows, stands in for
    "today" for travelers without a departure; ``days_over`` counts from the
    admitted-until date to the departure (or ``data_end``).
    """
    data_end = arrivals.select(F.max(sas_date("arrdate"))).scalar()
    rows = latest.select(
        "cicid",
        "visatype",
        mmddyyyy_date("dtaddto").alias("admitted_until"),
        sas_date("depdate").alias("departure_date"),
    ).where(F.col("admitted_until").isNotNull())
    over = (F.col("departure_date") > F.col("admitted_until")) | (
        F.col("departure_date").isNull() & (F.col("admitted_until") < data_end)
    )
    days_over = F.datediff(F.coalesce(F.col("departure_date"), data_end), F.col("admitted_until"))
    return rows.withColumn("overstay", over).withColumn("days_over", days_over)


def overstay_rate_by_visa_type(latest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per visa type: current records with an admitted-until date, how many overstay, and the rate."""
    flags = overstay_flags(latest, arrivals)
    return flags.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("overstay").cast("bigint").alias("overstays"),
    ).withColumn("rate", F.col("overstays") / F.col("records"))


def overstay_candidates(latest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Current records that left after their admitted-until date, or are still in past it."""
    return overstay_flags(latest, arrivals).where("overstay").select(
        "cicid", "admitted_until", "departure_date", "days_over"
    )


def age_band(birth_year) -> F.Column:
    """Ten-year band of the age in 2016 as text; implausible birth years give ``unknown``."""
    age = F.lit(2016) - birth_year
    band = F.least(F.floor(age / 10) * 10, F.lit(90)).cast("int").cast("string")
    valid = birth_year.isNotNull() & (birth_year <= 2016) & (birth_year >= 1900)
    return F.when(valid, band).otherwise(F.lit("unknown"))


def traveler_age_profile(dim_traveler: DataFrame) -> DataFrame:
    """Distinct travelers per age band and gender."""
    return dim_traveler.groupBy(
        age_band(F.col("birth_year")).alias("age_band"), "gender"
    ).agg(F.count_distinct("cicid").alias("travelers"))


def airline_monthly_volume(latest: DataFrame) -> DataFrame:
    """Air arrivals per airline and month over current records, with distinct flights."""
    return (
        latest.where(F.col("i94mode") == 1)
        .groupBy("airline", double_to_int("i94mon").alias("month"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.count_distinct("fltno").alias("flights"))
    )


def port_state_mismatch(fact: DataFrame, port_cities: DataFrame) -> DataFrame:
    """Per US port, how many travelers name a destination state other than the port's own.

    The fact is first reduced to counts per (port, state), so the join sees one
    row per pair and a dominant port costs nothing extra.
    """
    pairs = (
        fact.where(F.col("state_code").isNotNull() & F.col("city_code").isNotNull())
        .groupBy("city_code", "state_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ports = broadcast_if_small(
        port_cities.where(F.col("state_code").isNotNull()).select(
            F.col("code"), F.col("state_code").alias("port_state")
        )
    )
    joined = pairs.join(ports, pairs["city_code"] == ports["code"], "inner")
    per_port = joined.groupBy("city_code", "port_state").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("state_code") != F.col("port_state"), F.col("n")).otherwise(0)).alias("other_state"),
    )
    return per_port.select(
        "city_code",
        "port_state",
        "rows",
        "other_state",
        (F.col("other_state") / F.col("rows")).alias("share"),
    )


def daily_arrivals_rolling(fact: DataFrame) -> DataFrame:
    """Daily arrivals per port and the total of the seven calendar days ending that day."""
    daily = (
        fact.where(F.col("city_code").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("city_code", "arrival_date")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    week = Window.partitionBy("city_code").orderBy(F.unix_date("arrival_date")).rangeBetween(-6, 0)
    return daily.select(
        "city_code", "arrival_date", "arrivals", F.sum("arrivals").over(week).alias("arrivals_7d")
    )


def visitors_present_by_day(latest: DataFrame) -> DataFrame:
    """``day, state_code, visitors``: who has arrived and not yet left, up to the last arrival day.

    Arrivals and departures are first added up per state and day; running sums
    over these few rows give the number present, which holds until the next
    change.
    """
    stays = latest.select(
        F.col("i94addr").alias("state_code"), sas_date("arrdate").alias("arrived"), sas_date("depdate").alias("left")
    ).where("arrived IS NOT NULL AND (left IS NULL OR left > arrived)")
    moves = F.array(
        F.struct(F.col("arrived").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("left").alias("day"), F.lit(-1).alias("change")),
    )
    last_day = latest.agg(F.max(sas_date("arrdate"))).first()[0]
    changes = (
        stays.select("state_code", F.inline(moves)).where(F.col("day") <= F.lit(last_day))
        .groupBy("state_code", "day").agg(F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy("state_code").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date"))
    present = changes.select("state_code", "day", until.alias("until"), F.sum("change").over(by_day).alias("visitors"))
    return present.where("visitors > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), "state_code", "visitors"
    )


VISITORS_PRESENT_BY_DAY_SQL = """
WITH latest AS (
    SELECT i94addr AS state_code,
           DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS arrived,
           CASE WHEN depdate IS NULL OR isnan(depdate) THEN NULL
                ELSE DATE '1960-01-01' + CAST(depdate AS INTEGER) END AS departed
    FROM arrivals QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY source_file DESC) = 1
), days AS (
    SELECT unnest(generate_series(min(arrived)::TIMESTAMP, max(arrived)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM latest
)
SELECT day, state_code, count(*) AS visitors
FROM days JOIN latest ON arrived <= day AND (departed IS NULL OR departed > day)
GROUP BY ALL
"""


def port_peak_days(fact: DataFrame, days: int = 28, sigmas: int = 3) -> DataFrame:
    """Days whose arrivals at a port exceed the port's trailing mean by ``sigmas`` standard deviations.

    The trailing window is the ``days`` calendar days before the day; days
    without arrivals count as 0, which range-window sums give for free (no
    calendar is materialised).  A port needs a full window of history that is
    not constant; ports of every size follow the same rule.  The test ``a > mean + k * std`` is decided exactly in integers as
    ``28a - S > 0`` and ``(28a - S)**2 > k**2 * (28Q - S**2)`` for window sum
    ``S`` and sum of squares ``Q``.
    """
    daily = (
        fact.where(F.col("city_code").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("city_code", "arrival_date")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    day = F.unix_date("arrival_date")
    before = Window.partitionBy("city_code").orderBy(day).rangeBetween(-days, -1)
    history = Window.partitionBy("city_code")
    windowed = daily.select(
        "city_code",
        "arrival_date",
        "arrivals",
        F.coalesce(F.sum("arrivals").over(before), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.col("arrivals") * F.col("arrivals")).over(before), F.lit(0)).alias("q"),
        F.min(day).over(history).alias("first_day"),
    )
    lead = F.lit(days) * F.col("arrivals") - F.col("s")
    spread = F.lit(days) * F.col("q") - F.col("s") * F.col("s")
    peaks = windowed.where(
        (F.col("first_day") <= day - days)
        & (spread > 0)
        & (lead > 0)
        & (lead * lead > F.lit(sigmas * sigmas) * spread)
    )
    return peaks.select(
        "city_code",
        "arrival_date",
        "arrivals",
        (F.col("s") / F.lit(float(days))).alias("trailing_mean"),
        (F.sqrt(spread.cast("double")) / F.lit(float(days))).alias("trailing_std"),
    )


def port_weekday_profile(fact: DataFrame) -> DataFrame:
    """Arrivals per port and weekday (1 = Sunday ... 7 = Saturday) and each weekday's share of the port.

    Counts are partial aggregates per (port, weekday); the port totals come from
    a window over each port's at most seven rows.
    """
    counts = (
        fact.where(F.col("city_code").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("city_code", F.dayofweek("arrival_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    port_total = F.sum("arrivals").over(Window.partitionBy("city_code"))
    return counts.select("city_code", "weekday", "arrivals", (F.col("arrivals") / port_total).alias("share"))


def port_monthly_rank(fact: DataFrame, top: int = 10) -> DataFrame:
    """The busiest ports of each month by arrivals, ties sharing a rank (so possibly more rows)."""
    monthly = (
        fact.where(F.col("city_code").isNotNull())
        .groupBy("year", "month", "city_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    by_month = Window.partitionBy("year", "month").orderBy(F.desc("arrivals"))
    ranked = monthly.withColumn("rank", F.rank().over(by_month).cast("int"))
    return ranked.where(F.col("rank") <= top)


def monthly_mode_pivot(fact: DataFrame) -> DataFrame:
    """One row per month with counts spread over transport modes (0 when none)."""
    mode = F.col("transportation")

    def count_when(cond):
        return F.count_if(cond).cast("bigint")

    return fact.groupBy("year", "month").agg(
        count_when(mode == 1).alias("air"),
        count_when(mode == 2).alias("sea"),
        count_when(mode == 3).alias("land"),
        count_when(mode == 9).alias("not_reported"),
        count_when(mode.isNull() | ~mode.isin(1, 2, 3, 9)).alias("unknown"),
    )


def arrivals_by_state_code(fact: DataFrame) -> DataFrame:
    """Fact rows per destination state code as recorded, largest first."""
    return (
        fact.groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .orderBy(F.desc("arrivals"), F.asc_nulls_first("state_code"))
    )


def arrivals_without_flight(fact: DataFrame) -> DataFrame:
    """Per transport mode, fact rows and how many of them lack a flight number."""
    return fact.groupBy("transportation").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("flight_num").isNull()).cast("bigint").alias("missing_flight"),
    )


def decoded_arrivals(
    fact: DataFrame,
    code_port: DataFrame,
    code_state: DataFrame,
    code_country: DataFrame,
    code_transport: DataFrame,
    code_visa: DataFrame,
) -> DataFrame:
    """Every fact row with its codes decoded to labels (null where unlisted).

    Each code table is reduced to one label per code and broadcast after a size
    check, so the fact is scanned once and never shuffled.
    """

    def labels(codes: DataFrame, label: str, alias: str) -> DataFrame:
        one = codes.where(F.col("code").isNotNull()).groupBy("code").agg(F.min(label).alias(alias))
        return broadcast_if_small(one.withColumnRenamed("code", f"{alias}_code"))

    out = fact
    for codes, label, alias, key in [
        (code_port, "city", "port_name", "city_code"),
        (code_state, "state", "state_name", "state_code"),
        (code_country, "country", "citizenship", "country_code_cit"),
        (code_country, "country", "residence", "country_code_res"),
        (code_transport, "mode", "transport", "transportation"),
        (code_visa, "type", "visa_group", "visa"),
    ]:
        table = labels(codes, label, alias)
        out = out.join(table, out[key] == table[f"{alias}_code"], "left").drop(f"{alias}_code")
    return out.select(
        "cicid", "arrival_date", "departure_date", "city_code", "port_name", "state_code",
        "state_name", "citizenship", "residence", "transport", "visa_group", "flight_num",
    )


def arrivals_by_state_bucketed(fact: DataFrame, code_state: DataFrame) -> DataFrame:
    """Arrivals per listed state code, unlisted and missing codes gathered under ``99``."""
    per_state = fact.groupBy("state_code").agg(F.count(F.lit(1)).alias("n"))
    listed = broadcast_if_small(
        code_state.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("state").alias("state"))
    )
    assigned = per_state.join(listed, per_state["state_code"] == listed["code"], "left").select(
        F.when(F.col("code").isNotNull(), F.col("code")).otherwise(F.lit("99")).alias("assigned"),
        "n",
    )
    buckets = assigned.groupBy("assigned").agg(F.sum("n").alias("arrivals"))
    return buckets.join(listed, buckets["assigned"] == listed["code"], "left").select(
        F.col("assigned").alias("state_code"), "state", "arrivals"
    )


# --- reference SQL (DuckDB) stating each result over the raw tables -------------

ARRIVALS_BY_MONTH_AND_PORT_SQL = with_ctes(FACT_ARRIVALS_CTE, body="""
SELECT year, month, city_code, count(*) AS arrivals FROM fact_arrivals GROUP BY ALL
""")

ARRIVALS_BY_CITIZENSHIP_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, body="""
SELECT c.country_code_cit, l.country, c.arrivals,
  CAST(c.arrivals AS DOUBLE) / sum(c.arrivals) OVER () AS share
FROM (SELECT country_code_cit, count(*) AS arrivals FROM fact_arrivals GROUP BY 1) AS c
LEFT JOIN (SELECT code, min(country) AS country FROM code_country WHERE code IS NOT NULL GROUP BY 1) AS l
  ON c.country_code_cit = l.code
""")

ARRIVALS_VISA_MODE_CUBE_SQL = with_ctes(FACT_ARRIVALS_CTE, body="""
SELECT visa, transportation, grouping(visa) = 1 AS visa_all,
  grouping(transportation) = 1 AS transport_all, count(*) AS arrivals
FROM fact_arrivals GROUP BY CUBE (visa, transportation)
""")

STAY_LENGTH_BY_VISA_SQL = with_ctes(FACT_ARRIVALS_CTE, """
s AS (
  SELECT visa, departure_date - arrival_date AS stay FROM fact_arrivals
  WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date
)""", """
r AS (
  SELECT visa, stay, row_number() OVER (PARTITION BY visa ORDER BY stay) AS rn,
    count(*) OVER (PARTITION BY visa) AS n FROM s
)""", body="""
SELECT visa, max(n) AS stays, avg(stay) AS mean_days,
  CAST(min(CASE WHEN rn >= ceil(0.5 * n) THEN stay END) AS INTEGER) AS median_days,
  CAST(min(CASE WHEN rn >= ceil(0.9 * n) THEN stay END) AS INTEGER) AS p90_days
FROM r GROUP BY visa
""")

OVERSTAY_CANDIDATES_SQL = with_ctes(LATEST_CTE, """
t AS (
  SELECT cicid,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
      AS admitted_until,
    CASE WHEN NOT isnan(depdate) AND depdate >= -137774 AND depdate < 2936550
         THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date
  FROM latest
)""", """
e AS (
  SELECT max(CASE WHEN NOT isnan(arrdate) AND arrdate >= -137774 AND arrdate < 2936550
                  THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS data_end
  FROM arrivals
)""", body="""
SELECT cicid, admitted_until, departure_date,
  CAST(coalesce(departure_date, data_end) - admitted_until AS INTEGER) AS days_over
FROM t, e
WHERE admitted_until IS NOT NULL
  AND (departure_date > admitted_until OR (departure_date IS NULL AND admitted_until < data_end))
""")

TRAVELER_AGE_PROFILE_SQL = """
WITH d AS (
  SELECT cicid, TRY_CAST(floor(biryear) AS INTEGER) AS birth_year, gender
  FROM (SELECT DISTINCT cicid, i94cit, i94res, biryear, gender FROM arrivals) AS x
)
SELECT CASE WHEN birth_year IS NULL OR birth_year > 2016 OR birth_year < 1900 THEN 'unknown'
            ELSE CAST(CAST(least(floor((2016 - birth_year) / 10) * 10, 90) AS INTEGER) AS VARCHAR) END AS age_band,
  gender, count(DISTINCT cicid) AS travelers
FROM d GROUP BY ALL
"""

AIRLINE_MONTHLY_VOLUME_SQL = with_ctes(LATEST_CTE, body="""
SELECT airline, TRY_CAST(floor(i94mon) AS INTEGER) AS month, count(*) AS arrivals,
  count(DISTINCT fltno) AS flights
FROM latest WHERE i94mode = 1 GROUP BY ALL
""")

PORT_STATE_MISMATCH_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, PORT_CITIES_CTE, body="""
SELECT f.city_code, p.state_code AS port_state, count(*) AS rows,
  count(*) FILTER (WHERE f.state_code <> p.state_code) AS other_state,
  CAST(count(*) FILTER (WHERE f.state_code <> p.state_code) AS DOUBLE) / count(*) AS share
FROM fact_arrivals AS f JOIN code_port_cities AS p ON f.city_code = p.code
WHERE p.state_code IS NOT NULL AND f.state_code IS NOT NULL
GROUP BY 1, 2
""")

DAILY_ARRIVALS_ROLLING_SQL = with_ctes(FACT_ARRIVALS_CTE, body="""
SELECT city_code, arrival_date, arrivals,
  CAST(sum(arrivals) OVER (PARTITION BY city_code ORDER BY arrival_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS arrivals_7d
FROM (SELECT city_code, arrival_date, count(*) AS arrivals FROM fact_arrivals
      WHERE city_code IS NOT NULL AND arrival_date IS NOT NULL GROUP BY 1, 2) AS d
""")

PORT_MONTHLY_RANK_SQL = with_ctes(FACT_ARRIVALS_CTE, body="""
SELECT * FROM (
  SELECT year, month, city_code, arrivals,
    CAST(rank() OVER (PARTITION BY year, month ORDER BY arrivals DESC) AS INTEGER) AS rank
  FROM (SELECT year, month, city_code, count(*) AS arrivals FROM fact_arrivals
        WHERE city_code IS NOT NULL GROUP BY 1, 2, 3) AS m
) AS r WHERE rank <= 10
""")

MONTHLY_MODE_PIVOT_SQL = with_ctes(FACT_ARRIVALS_CTE, body="""
SELECT year, month,
  count(*) FILTER (WHERE transportation = 1) AS air,
  count(*) FILTER (WHERE transportation = 2) AS sea,
  count(*) FILTER (WHERE transportation = 3) AS land,
  count(*) FILTER (WHERE transportation = 9) AS not_reported,
  count(*) FILTER (WHERE transportation IS NULL OR transportation NOT IN (1, 2, 3, 9)) AS unknown
FROM fact_arrivals GROUP BY year, month
""")

ARRIVALS_BY_STATE_CODE_SQL = with_ctes(FACT_ARRIVALS_CTE, body="""
SELECT state_code, count(*) AS arrivals FROM fact_arrivals GROUP BY 1
""")

ARRIVALS_WITHOUT_FLIGHT_SQL = with_ctes(FACT_ARRIVALS_CTE, body="""
SELECT transportation, count(*) AS rows, count(*) FILTER (WHERE flight_num IS NULL) AS missing_flight
FROM fact_arrivals GROUP BY 1
""")

DECODED_ARRIVALS_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, body="""
SELECT f.cicid, f.arrival_date, f.departure_date, f.city_code, p.l AS port_name, f.state_code,
  s.l AS state_name, c1.l AS citizenship, c2.l AS residence, t.l AS transport, v.l AS visa_group,
  f.flight_num
FROM fact_arrivals AS f
LEFT JOIN (SELECT code, min(city) AS l FROM code_port GROUP BY 1) AS p ON f.city_code = p.code
LEFT JOIN (SELECT code, min(state) AS l FROM code_state GROUP BY 1) AS s ON f.state_code = s.code
LEFT JOIN (SELECT code, min(country) AS l FROM code_country GROUP BY 1) AS c1 ON f.country_code_cit = c1.code
LEFT JOIN (SELECT code, min(country) AS l FROM code_country GROUP BY 1) AS c2 ON f.country_code_res = c2.code
LEFT JOIN (SELECT code, min(mode) AS l FROM code_transport GROUP BY 1) AS t ON f.transportation = t.code
LEFT JOIN (SELECT code, min(type) AS l FROM code_visa GROUP BY 1) AS v ON f.visa = v.code
""")

ARRIVALS_BY_STATE_BUCKETED_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, """
listed AS (SELECT code, min(state) AS state FROM code_state WHERE code IS NOT NULL GROUP BY 1)""", """
b AS (
  SELECT CASE WHEN l.code IS NOT NULL THEN l.code ELSE '99' END AS state_code, count(*) AS arrivals
  FROM fact_arrivals AS f LEFT JOIN listed AS l ON f.state_code = l.code GROUP BY 1
)""", body="""
SELECT b.state_code, l.state, b.arrivals FROM b LEFT JOIN listed AS l ON b.state_code = l.code
""")

STAY_LENGTH_BY_COUNTRY_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, """
s AS (
  SELECT country_code_cit, departure_date - arrival_date AS stay FROM fact_arrivals
  WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date
)""", """
r AS (
  SELECT country_code_cit, stay, row_number() OVER (PARTITION BY country_code_cit ORDER BY stay) AS rn,
    count(*) OVER (PARTITION BY country_code_cit) AS n FROM s
)""", """
stats AS (
  SELECT country_code_cit, max(n) AS stays, avg(stay) AS mean_days,
    CAST(min(CASE WHEN rn >= ceil(0.5 * n) THEN stay END) AS INTEGER) AS median_days,
    CAST(min(CASE WHEN rn >= ceil(0.9 * n) THEN stay END) AS INTEGER) AS p90_days
  FROM r GROUP BY country_code_cit
)""", body="""
SELECT s.country_code_cit, l.country, s.stays, s.mean_days, s.median_days, s.p90_days
FROM stats AS s
LEFT JOIN (SELECT code, min(country) AS country FROM code_country WHERE code IS NOT NULL GROUP BY 1) AS l
  ON s.country_code_cit = l.code
""")

OVERSTAY_RATE_BY_VISA_TYPE_SQL = with_ctes(LATEST_CTE, """
t AS (
  SELECT visatype,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
      AS admitted_until,
    CASE WHEN NOT isnan(depdate) AND depdate >= -137774 AND depdate < 2936550
         THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date
  FROM latest
)""", """
e AS (
  SELECT max(CASE WHEN NOT isnan(arrdate) AND arrdate >= -137774 AND arrdate < 2936550
                  THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS data_end
  FROM arrivals
)""", body="""
SELECT visatype, count(*) AS records,
  count(*) FILTER (WHERE departure_date > admitted_until
                   OR (departure_date IS NULL AND admitted_until < data_end)) AS overstays,
  CAST(count(*) FILTER (WHERE departure_date > admitted_until
                   OR (departure_date IS NULL AND admitted_until < data_end)) AS DOUBLE) / count(*) AS rate
FROM t, e WHERE admitted_until IS NOT NULL GROUP BY visatype
""")

PORT_PEAK_DAYS_SQL = with_ctes(FACT_ARRIVALS_CTE, """
daily AS (
  SELECT city_code, arrival_date, count(*) AS arrivals FROM fact_arrivals
  WHERE city_code IS NOT NULL AND arrival_date IS NOT NULL GROUP BY 1, 2
)""", """
w AS (
  SELECT city_code, arrival_date, arrivals,
    coalesce(sum(arrivals) OVER r, 0) AS s,
    coalesce(sum(arrivals * arrivals) OVER r, 0) AS q,
    min(arrival_date) OVER (PARTITION BY city_code) AS first_day
  FROM daily
  WINDOW r AS (PARTITION BY city_code ORDER BY arrival_date
               RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)""", body="""
SELECT city_code, arrival_date, arrivals, s / 28.0 AS trailing_mean,
  sqrt(CAST(28 * q - s * s AS DOUBLE)) / 28.0 AS trailing_std
FROM w
WHERE first_day <= arrival_date - 28 AND 28 * q - s * s > 0 AND 28 * arrivals - s > 0
  AND (28 * arrivals - s) * (28 * arrivals - s) > 9 * (28 * q - s * s)
""")

PORT_WEEKDAY_PROFILE_SQL = with_ctes(FACT_ARRIVALS_CTE, body="""
SELECT city_code, weekday, arrivals, CAST(arrivals AS DOUBLE) / sum(arrivals) OVER (PARTITION BY city_code) AS share
FROM (SELECT city_code, CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS weekday, count(*) AS arrivals
      FROM fact_arrivals WHERE city_code IS NOT NULL AND arrival_date IS NOT NULL GROUP BY 1, 2) AS c
""")
