"""Jobs over the raw arrival extracts: profiling, feed reports, versions and validation.

Arrival rows carry ``source_file``, the monthly extract they came from.  Records
can repeat inside an extract and be re-sent in a later one with other values;
these jobs measure that and derive one current row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart import schemas
from starmart.operators.joins import broadcast_if_small
from starmart.sqltext import CATALOG_AND_CODES, LATEST_CTE, with_ctes


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type name, row count and non-null count (NaN counts as present).

    One aggregate computes every count in a single scan; the one result row is
    then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    stacked = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("row_count"),
            F.col(f"__nn_{i}").alias("non_null_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return wide.select(F.explode(F.array(*stacked)).alias("p")).select("p.*")


def extract_null_report(arrivals: DataFrame) -> DataFrame:
    """Per extract and source column: rows of that extract and nulls in the column (NaN is not null)."""
    columns = [c for c in arrivals.columns if c != "source_file"]
    wide = arrivals.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"__null_{i}") for i, c in enumerate(columns)],
    )
    stacked = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count"))
        for i, c in enumerate(columns)
    ]
    return wide.select(
        "source_file", F.col("__rows").alias("row_count"), F.explode(F.array(*stacked)).alias("p")
    ).select("source_file", "p.column_name", "row_count", "p.null_count")


def extract_month_start(source_file) -> F.Column:
    """First day of the month an extract covers, from ``..._YYYY_MM...`` in its name."""
    year = F.regexp_extract(source_file, r"(\d{4})_(\d{2})", 1)
    month = F.regexp_extract(source_file, r"(\d{4})_(\d{2})", 2)
    return F.when(year != "", F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def extract_ingest_report(arrivals: DataFrame) -> DataFrame:
    """Per extract: rows, distinct records, repeats, records re-sent from earlier extracts, late rows.

    The record side works on distinct ``(cicid, source_file)`` pairs: the
    distinct's map-side partial aggregation collapses repeats before any
    shuffle, so a heavily repeated record is one pair, and a window over each
    record's few pairs finds its first extract.
    """
    arrival_date = sas_date("arrdate")
    per_file = arrivals.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(arrival_date < extract_month_start(F.col("source_file"))).cast("bigint").alias("late"),
    )
    pairs = arrivals.select("cicid", "source_file").distinct()
    first = pairs.withColumn("first_file", F.min("source_file").over(Window.partitionBy("cicid")))
    records = (
        first.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("source_file") > F.col("first_file")).cast("bigint").alias("resent"),
        )
    )
    return per_file.join(records, "source_file", "left").select(
        "source_file",
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("repeats"),
        "resent",
        "late",
    )


def count_arrivals(arrivals: DataFrame) -> DataFrame:
    """Rows read, distinct rows (NaN equals NaN, null equals null) and distinct record ids.

    Rows are first grouped on every column (one shuffle with map-side
    combining); the group sizes then give both totals in one final aggregate.
    """
    groups = arrivals.groupBy(*arrivals.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("cicid").alias("distinct_cicid"),
    )


def resent_record_changes(arrivals: DataFrame) -> DataFrame:
    """Records found in more than one extract: versions, first and last extract, changed columns.

    A column changed when its values differ among the record's rows, null and
    NaN counting as values.  Re-sent records are a small share, so they are
    found first with a narrow hash aggregate (a record whose extract-name
    hashes differ); a semi-join on ``cicid`` keeps only their rows, and the
    shuffle it needs also clusters them for the aggregates that follow.  There
    every buffer is fixed-width, so Spark runs Tungsten hash aggregates
    (string ``min``/``max`` would force sorting): numeric columns compare their
    ``min`` and ``max``, text columns the ``min`` and ``max`` of a 64-bit hash
    of the value, which misses a change only if two different values of one
    record collide (probability about 2**-64 per pair).  Versions and the
    first and last extract names are exact, from the reduced rows.
    """
    columns = sorted(c for c in arrivals.columns if c not in ("source_file", "cicid"))
    numeric = {f.name for f in arrivals.schema.fields if f.dataType.typeName() in ("double", "long", "integer")}
    file_hash = F.xxhash64("source_file")
    resent = (
        arrivals.groupBy("cicid")
        .agg(F.min(file_hash).alias("lo"), F.max(file_hash).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("cicid")
    )
    rows = arrivals.join(resent, "cicid", "left_semi")
    per_file = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        value = F.col(c) if c in numeric else F.xxhash64(F.col(c))
        per_file += [F.min(value).alias(f"__min{i}"), F.max(value).alias(f"__max{i}"), F.count(c).alias(f"__cnt{i}")]
    files = rows.groupBy("cicid", "source_file").agg(*per_file)
    per_record = [
        F.count(F.lit(1)).alias("versions"),
        F.min("source_file").alias("first_extract"),
        F.max("source_file").alias("last_extract"),
        F.sum("__n").alias("__n"),
    ]
    for i in range(len(columns)):
        per_record += [
            F.min(f"__min{i}").alias(f"__min{i}"),
            F.max(f"__max{i}").alias(f"__max{i}"),
            F.sum(f"__cnt{i}").alias(f"__cnt{i}"),
        ]
    grouped = files.groupBy("cicid").agg(*per_record).where(F.col("versions") > 1)
    flags = [
        F.when(
            ~F.col(f"__min{i}").eqNullSafe(F.col(f"__max{i}"))
            | ((F.col(f"__cnt{i}") > 0) & (F.col(f"__cnt{i}") < F.col("__n"))),
            F.lit(c),
        )
        for i, c in enumerate(columns)
    ]
    return grouped.select(
        "cicid", "versions", "first_extract", "last_extract", F.array_compact(F.array(*flags)).alias("changed")
    )


def latest_versions(rows: DataFrame, key: str = "cicid", order: str = "source_file") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    A row is the latest if no other follows it.  Asked this way, rows are sorted
    only after the shuffle, in partitions of bounded size, and not also before it,
    where a task would hold its whole input.  Only the columns that the caller uses
    are read and moved.  Rows of one key sharing the greatest ``order`` must be
    equal (copies).
    """
    following = F.lead(F.lit(True)).over(Window.partitionBy(key).orderBy(order))
    return rows.withColumn("__followed", following).where(F.col("__followed").isNull()).drop("__followed")


def visa_type_transitions(arrivals: DataFrame, corrections: DataFrame) -> DataFrame:
    """``type_before, type_after, changes`` over each record's successive versions.

    Versions follow the extract names, those of ``arrivals`` before those of
    ``corrections``; null is a type of its own.
    """
    def versions(rows: DataFrame, turn: int) -> DataFrame:
        return rows.select("cicid", F.lit(turn).alias("turn"), "source_file", "visatype")

    rows = versions(arrivals, 0).union(versions(corrections, 1)).distinct()
    in_order = Window.partitionBy("cicid").orderBy("turn", "source_file")
    pairs = rows.select(
        F.lag("visatype").over(in_order).alias("type_before"), F.col("visatype").alias("type_after"),
        F.row_number().over(in_order).alias("version"),
    )
    changed = pairs.where((F.col("version") > 1) & ~F.col("type_before").eqNullSafe(F.col("type_after")))
    return changed.groupBy("type_before", "type_after").agg(F.count(F.lit(1)).alias("changes"))


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def final_monthly_arrivals_estimate(arrivals: DataFrame) -> DataFrame:
    """Expected final arrivals per month, from how much earlier months grew with later extracts.

    Each record counts once, with the delay in months between its arrival and the
    first extract that holds it.  ``growth`` at delay k is the ratio of the
    arrivals known k + 1 and k months after their month, over all months that are
    old enough; a month's known arrivals are multiplied by every growth still to
    come.  The arrivals are reduced to one row per month and delay first.
    """
    extract_month = _month_number(
        F.regexp_extract("source_file", r"(\d{4})_(\d{2})", 1).try_cast("int"),
        F.regexp_extract("source_file", r"(\d{4})_(\d{2})", 2).try_cast("int"),
    )
    last = arrivals.select(F.max(extract_month)).scalar()
    earliest = Window.partitionBy("cicid").orderBy(F.asc_nulls_last("source_file"))
    first_seen = arrivals.withColumn("__r", F.row_number().over(earliest)).where(F.col("__r") == 1)
    day = sas_date("arrdate")
    month = _month_number(F.year(day), F.month(day))
    counts = (
        first_seen.select(month.alias("m"), F.greatest(extract_month - month, F.lit(0)).alias("delay"))
        .where(F.col("m") <= last)
        .groupBy("m", "delay")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    from_delay = F.greatest(F.col("delay") - 1, F.lit(0))
    to_delay = last - F.col("m") - 1
    growth = (
        counts.where(to_delay >= from_delay)
        .select("delay", "n", F.explode(F.sequence(from_delay, to_delay)).alias("k"))
        .groupBy("k")
        .agg(F.sum("n").alias("later"), F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n"))).alias("sooner"))
        .select("k", F.when(F.col("sooner") > 0, F.col("later") / F.col("sooner")).otherwise(1.0).alias("g"))
    )
    # One entry per month of delay.
    steps = growth.select(F.array_sort(F.collect_list(F.struct("k", "g")))).scalar()
    known = counts.groupBy("m").agg(F.sum("n").alias("known"))
    to_come = F.coalesce(F.product(F.when(F.col("s.k") >= last - F.col("m"), F.col("s.g"))), F.lit(1.0))
    factors = (
        known.select("m", "known", F.explode_outer(steps).alias("s"))
        .groupBy("m", "known")
        .agg(to_come.alias("factor"))
    )
    return factors.select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        "known",
        (F.col("known") * F.col("factor")).alias("expected"),
        (1 / F.col("factor")).alias("completeness"),
    )


# Validation rules of raw arrival rows, in the order their names sort.
QUARANTINE_RULES = [
    "country_unlisted",
    "date_invalid",
    "departure_before_arrival",
    "port_unlisted",
    "state_unlisted",
]


def quarantine_flags(
    arrivals: DataFrame, code_port: DataFrame, code_state: DataFrame, code_country: DataFrame
) -> DataFrame:
    """Arrival rows with ``reasons``, the sorted names of the rules each row breaks.

    Code tables are broadcast (after a size check) so the arrivals are scanned
    once and never shuffled.
    """

    def listed(codes: DataFrame, name: str) -> DataFrame:
        return broadcast_if_small(
            codes.where(F.col("code").isNotNull()).select(F.col("code").alias(name)).distinct()
        )

    ports = listed(code_port, "__port")
    states = listed(code_state, "__state")
    cit = listed(code_country.select(F.col("code").cast("double").alias("code")), "__cit")
    res = listed(code_country.select(F.col("code").cast("double").alias("code")), "__res")
    joined = (
        arrivals.join(ports, arrivals["i94port"] == ports["__port"], "left")
        .join(states, arrivals["i94addr"] == states["__state"], "left")
        .join(cit, arrivals["i94cit"] == cit["__cit"], "left")
        .join(res, arrivals["i94res"] == res["__res"], "left")
    )
    arr = sas_date("arrdate")
    dep = sas_date("depdate")
    rules = {
        "country_unlisted": (F.col("i94cit").isNotNull() & F.col("__cit").isNull())
        | (F.col("i94res").isNotNull() & F.col("__res").isNull()),
        "date_invalid": (F.col("arrdate").isNotNull() & arr.isNull()) | (F.col("depdate").isNotNull() & dep.isNull()),
        "departure_before_arrival": arr.isNotNull() & dep.isNotNull() & (dep < arr),
        "port_unlisted": F.col("i94port").isNull() | F.col("__port").isNull(),
        "state_unlisted": F.col("i94addr").isNotNull() & F.col("__state").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in QUARANTINE_RULES]))
    return joined.select(*arrivals.columns, reasons.alias("reasons"))


def quarantined(flagged: DataFrame) -> DataFrame:
    """Rows breaking at least one rule: ``cicid, source_file, reasons``."""
    return flagged.where(F.size("reasons") > 0).select("cicid", "source_file", "reasons")


def clean_rows(flagged: DataFrame) -> DataFrame:
    """Rows breaking no rule, with their original columns unchanged."""
    return flagged.where(F.size("reasons") == 0).drop("reasons")


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A sample of ``fraction`` of the rows of each ``stratum`` value (null is a stratum).

    A row is kept if a seeded hash of its content falls below the fraction.  The
    rule is the same for every stratum and needs no sizes, sorting or shuffle,
    and the sample does not depend on partitioning.  Each kept row carries
    ``sample_weight``, the number of rows it stands for.
    """
    scale = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(stratum), *[F.col(f"`{c}`") for c in df.columns]), F.lit(scale))
    return df.where(h < round(fraction * scale)).withColumn("sample_weight", F.lit(1.0 / fraction))


# --- reference SQL (DuckDB) stating each result over the raw tables -------------

_SOURCE_COLUMNS = [f.name for f in schemas.ARRIVALS.fields if f.name != "source_file"]

PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS row_count, count({f.name}) AS non_null_count FROM arrivals"
    for f in schemas.ARRIVALS.fields
)

EXTRACT_NULL_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM arrivals GROUP BY source_file"
    for c in _SOURCE_COLUMNS
)

EXTRACT_INGEST_REPORT_SQL = """
WITH pairs AS (SELECT DISTINCT cicid, source_file FROM arrivals),
firsts AS (SELECT cicid, min(source_file) AS first_file FROM pairs GROUP BY 1),
rec AS (
  SELECT p.source_file, count(*) AS records, count(*) FILTER (WHERE p.source_file > f.first_file) AS resent
  FROM pairs AS p JOIN firsts AS f USING (cicid) GROUP BY 1
),
raw AS (
  SELECT source_file, count(*) AS rows,
    count(*) FILTER (WHERE
      (CASE WHEN NOT isnan(arrdate) AND arrdate >= -137774 AND arrdate < 2936550
            THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END)
      < make_date(CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 1) AS INTEGER),
                  CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 2) AS INTEGER), 1)) AS late
  FROM arrivals GROUP BY 1
)
SELECT raw.source_file, rows, records, rows - records AS repeats, resent, late
FROM raw LEFT JOIN rec USING (source_file)
"""

COUNT_ARRIVALS_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals) AS d) AS distinct_rows,
  count(DISTINCT cicid) AS distinct_cicid
FROM arrivals
"""

_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + CAST(count(*) FILTER (WHERE {c} IS NULL) > 0 AS INTEGER) > 1 "
    f"THEN '{c}' END"
    for c in sorted(c for c in _SOURCE_COLUMNS if c != "cicid")
)

RESENT_RECORD_CHANGES_SQL = f"""
SELECT cicid, count(DISTINCT source_file) AS versions, min(source_file) AS first_extract,
  max(source_file) AS last_extract,
  list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
FROM arrivals GROUP BY cicid HAVING count(DISTINCT source_file) > 1
"""

UPSERT_ARRIVALS_LATEST_SQL = with_ctes(LATEST_CTE, body="SELECT * FROM latest")

QUARANTINE_BAD_ARRIVALS_SQL = with_ctes(*CATALOG_AND_CODES, """
flags AS (
  SELECT a.cicid, a.source_file,
    (a.i94cit IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_country AS c WHERE c.code = a.i94cit))
      OR (a.i94res IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_country AS c WHERE c.code = a.i94res))
      AS country_unlisted,
    (a.arrdate IS NOT NULL AND NOT (NOT isnan(a.arrdate) AND a.arrdate >= -137774 AND a.arrdate < 2936550))
      OR (a.depdate IS NOT NULL AND NOT (NOT isnan(a.depdate) AND a.depdate >= -137774 AND a.depdate < 2936550))
      AS date_invalid,
    (NOT isnan(a.arrdate) AND a.arrdate >= -137774 AND a.arrdate < 2936550)
      AND (NOT isnan(a.depdate) AND a.depdate >= -137774 AND a.depdate < 2936550)
      AND floor(a.depdate) < floor(a.arrdate) AS departure_before_arrival,
    a.i94port IS NULL OR NOT EXISTS (SELECT 1 FROM code_port AS p WHERE p.code = a.i94port) AS port_unlisted,
    a.i94addr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_state AS s WHERE s.code = a.i94addr)
      AS state_unlisted
  FROM arrivals AS a
)""", body="""
SELECT cicid, source_file, reasons FROM (
  SELECT cicid, source_file, list_filter([
    CASE WHEN country_unlisted THEN 'country_unlisted' END,
    CASE WHEN date_invalid THEN 'date_invalid' END,
    CASE WHEN departure_before_arrival THEN 'departure_before_arrival' END,
    CASE WHEN port_unlisted THEN 'port_unlisted' END,
    CASE WHEN state_unlisted THEN 'state_unlisted' END], lambda x: x IS NOT NULL) AS reasons
  FROM flags
) AS r WHERE len(reasons) > 0
""")

VISA_TYPE_TRANSITIONS_SQL = """
WITH versions AS (
    SELECT DISTINCT cicid, 0 AS turn, source_file, visatype FROM arrivals
    UNION ALL
    SELECT DISTINCT cicid, 1 AS turn, source_file, visatype FROM corrections
), pairs AS (
    SELECT lag(visatype) OVER record AS type_before, visatype AS type_after, row_number() OVER record AS version
    FROM versions WINDOW record AS (PARTITION BY cicid ORDER BY turn, source_file)
)
SELECT type_before, type_after, count(*) AS changes
FROM pairs WHERE version > 1 AND type_before IS DISTINCT FROM type_after GROUP BY ALL
"""

FINAL_MONTHLY_ARRIVALS_ESTIMATE_SQL = r"""
WITH extracts AS (
  SELECT DISTINCT source_file, CAST(regexp_extract(source_file, '(\d{4})_(\d{2})', 1) AS INTEGER) * 12
    + CAST(regexp_extract(source_file, '(\d{4})_(\d{2})', 2) AS INTEGER) - 1 AS e FROM arrivals
), last_extract AS (SELECT max(e) AS l FROM extracts),
first_seen AS (
  SELECT DISTINCT cicid, source_file, DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS d
  FROM (SELECT * FROM arrivals QUALIFY source_file = min(source_file) OVER (PARTITION BY cicid)) AS a
  WHERE NOT isnan(arrdate) AND arrdate >= -137774 AND arrdate < 2936550
), delays AS (
  SELECT year(d) * 12 + month(d) - 1 AS m, greatest(e - (year(d) * 12 + month(d) - 1), 0) AS delay
  FROM first_seen JOIN extracts USING (source_file)
), known AS (
  SELECT m, l - m AS age, count(*) AS known FROM delays, last_extract WHERE m <= l GROUP BY ALL
), growth AS (
  SELECT k, CASE WHEN count(*) FILTER (WHERE delay <= k) = 0 THEN 1.0::DOUBLE
    ELSE count(*) FILTER (WHERE delay <= k + 1)::DOUBLE / count(*) FILTER (WHERE delay <= k) END AS g
  FROM delays, last_extract, (SELECT unnest(range(0, 1200)) AS k) AS ks WHERE m + k + 1 <= l GROUP BY k
), factors AS (
  SELECT m, known, coalesce(product(g), 1.0::DOUBLE) AS f FROM known LEFT JOIN growth ON k >= age GROUP BY ALL
)
SELECT make_date(m // 12, m % 12 + 1, 1) AS month, known, known * f AS expected, 1 / f AS completeness FROM factors
"""
