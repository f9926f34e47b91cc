"""The SAS ``PROC FORMAT`` label catalog: lines in, code/label entries out.

The catalog is a set of text files.  A value section opens at a line whose first
word is ``value`` followed by a name (``value $i94prtl``) and closes at the first
``;`` outside single quotes.  Some code lists exist only inside a comment
(``/* I94VISA - ...`` up to ``*/``).  Each entry is one ``code = label`` line.

Finding sections is stateful across lines, but only the few lines that open or
close a section carry state.  The parse therefore:

1. flags every line with row-local regexes (one narrow, fully parallel pass);
2. turns the sparse opener/closer lines into ``(file, section, first, last)``
   intervals with a window over those few rows only;
3. joins the lines to the intervals (a broadcast once the interval count is
   checked), so a file of any length is never funnelled through one task;
4. splits each entry line at its first ``=`` outside quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.codes import int_code
from starmart.operators.joins import broadcast_if_small
from starmart.sqltext import CATALOG_AND_CODES, with_ctes

# A line whose first word is "value" (any case) followed by the section name.
VALUE_OPENER = r"^\s*(?i:value)\s+\$?(\w+)"
# A comment that opens a code list: "/* NAME - ...".
COMMENT_OPENER = r"^\s*/\*\s*(\w+)\s+-"
# Everything before the first ";" that is outside single quotes.
BEFORE_SEMICOLON = r"^((?:[^';]++|'[^']*+')*+);"
# An entry: code, then the first "=" outside single quotes, then the label.
ENTRY = r"(?s)^((?:[^'=]++|'[^']*+')*+)=(.*)$"
# Outer blanks, tabs and line-end characters.
OUTER_SPACE = r"^\s+|\s+$"
# One pair of enclosing single quotes.
ENCLOSING_QUOTES = r"(?s)^'(.*)'$"

# Upper bound on section intervals that may be broadcast to every task.
MAX_BROADCAST_SECTIONS = 100_000


def catalog_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog text files into ``(file_name, line_no, line)`` rows.

    Each file arrives whole and is split into numbered lines; carriage returns
    are kept as they are in the file, like the stored ``label_lines`` table.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def _unquote(c):
    stripped = F.regexp_replace(c, OUTER_SPACE, "")
    return F.regexp_replace(stripped, ENCLOSING_QUOTES, "$1")


def section_intervals(lines: DataFrame) -> DataFrame:
    """One row per section: ``file_name, section, kind, start_line, end_line``.

    Entries of a section are the lines after ``start_line`` up to and including
    ``end_line``.  A section without a closer runs to the next ``value`` line or
    the end of its file.  A comment list may lie inside a value section.
    """
    flagged = lines.select(
        "file_name",
        "line_no",
        F.lower(F.regexp_extract("line", VALUE_OPENER, 1)).alias("value_name"),
        F.lower(F.regexp_extract("line", COMMENT_OPENER, 1)).alias("comment_name"),
        F.col("line").rlike(BEFORE_SEMICOLON).alias("has_semicolon"),
        F.col("line").contains("*/").alias("has_comment_end"),
    )
    events = flagged.where(
        (F.col("value_name") != "")
        | (F.col("comment_name") != "")
        | F.col("has_semicolon")
        | F.col("has_comment_end")
    )
    ahead = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    later = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)
    is_opener = (F.col("value_name") != "") | (F.col("comment_name") != "")
    marked = events.select(
        "*",
        F.min(F.when(F.col("has_semicolon"), F.col("line_no"))).over(ahead).alias("next_semicolon"),
        F.min(F.when(F.col("has_comment_end"), F.col("line_no"))).over(ahead).alias("next_comment_end"),
        F.min(F.when(F.col("value_name") != "", F.col("line_no"))).over(later).alias("next_value"),
    )
    openers = marked.where(is_opener)
    kind = F.when(F.col("value_name") != "", F.lit("value")).otherwise(F.lit("comment"))
    # Only a section's own closer ends it: a remark inside does not, nor does the next section's closer.
    own_semicolon = F.when(F.coalesce(F.col("next_semicolon") < F.col("next_value"), F.lit(True)), F.col("next_semicolon"))
    closer = F.when(kind == "value", own_semicolon).otherwise(F.col("next_comment_end"))
    end_line = F.coalesce(closer, F.col("next_value") - 1, F.lit(2**31 - 1))
    return openers.select(
        "file_name",
        F.when(kind == "value", F.col("value_name")).otherwise(F.col("comment_name")).alias("section"),
        kind.alias("kind"),
        F.col("line_no").alias("start_line"),
        end_line.cast("int").alias("end_line"),
        F.coalesce(closer, F.lit(-1)).alias("closer_line"),
    )


def parse_label_catalog(lines: DataFrame, clean: bool = False) -> DataFrame:
    """Every ``code = label`` entry of every section of every catalog file.

    Returns ``file_name, line_no, section, code, label``.  Section names are
    lower-cased without a leading ``$``.  Code and label lose outer blanks, tabs
    and carriage returns, then one pair of enclosing single quotes; what is
    inside the quotes (padding, doubled quotes) is kept.  With ``clean`` the
    text inside the quotes is also trimmed and ``''`` becomes ``'``.  Lines
    without ``=`` give no row, and a missing section simply has no rows.
    """
    entries = parse_label_entries(lines).drop("kind")
    if not clean:
        return entries
    return entries.select(
        "file_name",
        "line_no",
        "section",
        *[F.regexp_replace(F.regexp_replace(c, OUTER_SPACE, ""), "''", "'").alias(c) for c in ("code", "label")],
    )


def parse_value_sections(lines: DataFrame) -> DataFrame:
    """Entries of ``value NAME ... ;`` sections only."""
    return parse_label_entries(lines).where(F.col("kind") == "value").drop("kind")


def parse_comment_lists(lines: DataFrame) -> DataFrame:
    """Entries of code lists that exist only inside ``/* NAME - ... */`` comments."""
    return parse_label_entries(lines).where(F.col("kind") == "comment").drop("kind")


def parse_label_entries(lines: DataFrame) -> DataFrame:
    """Entries with ``kind``: ``value`` for value sections, ``comment`` for comment lists."""
    intervals = broadcast_if_small(section_intervals(lines), MAX_BROADCAST_SECTIONS)
    ln = lines.alias("ln")
    iv = intervals.alias("iv")
    inside = ln.join(
        iv,
        (F.col("ln.file_name") == F.col("iv.file_name"))
        & (F.col("ln.line_no") >= F.col("iv.start_line"))
        & (F.col("ln.line_no") <= F.col("iv.end_line")),
        "inner",
    )
    # A line inside two sections belongs to the one opened last; a line that opens a section is no entry.
    inside = (
        inside.groupBy("ln.file_name", "ln.line_no")
        .agg(F.max_by(F.struct(F.struct("ln.*").alias("ln"), F.struct("iv.*").alias("iv")), "iv.start_line").alias("last"))
        .select("last.*").where("ln.line_no > iv.start_line")
    )
    on_closer = F.col("ln.line_no") == F.col("iv.closer_line")
    content = (
        F.when(on_closer & (F.col("iv.kind") == "value"), F.regexp_extract("ln.line", BEFORE_SEMICOLON, 1))
        .when(on_closer, F.substring_index("ln.line", "*/", 1))
        .otherwise(F.col("ln.line"))
    )
    with_content = inside.select(
        F.col("ln.file_name").alias("file_name"),
        F.col("ln.line_no").alias("line_no"),
        F.col("iv.section").alias("section"),
        F.col("iv.kind").alias("kind"),
        content.alias("content"),
    ).where(F.col("content").rlike(ENTRY))
    return with_content.select(
        "file_name",
        "line_no",
        "section",
        "kind",
        _unquote(F.regexp_extract("content", ENTRY, 1)).alias("code"),
        _unquote(F.regexp_extract("content", ENTRY, 2)).alias("label"),
    )


def materialised_entries(lines: DataFrame) -> DataFrame:
    """The catalog parsed once and checkpointed, for jobs that slice it into several code tables.

    ``checkpoint`` writes the (small) entries to the session's checkpoint
    folder and cuts the lineage, so the five code tables and their size checks
    read the stored entries instead of parsing the catalog again each.
    """
    return parse_label_catalog(lines).checkpoint(eager=True)


def code_table(entries: DataFrame, section: str, label_name: str, int_codes: bool) -> DataFrame:
    """One code table: the distinct ``(code, label)`` pairs of one section.

    ``int_codes`` casts codes to int (null when not a whole number); string
    codes keep leading zeros and case.
    """
    pairs = entries.where(F.col("section") == section).select("code", "label").distinct()
    code = int_code("code") if int_codes else F.col("code")
    return pairs.select(code.alias("code"), F.col("label").alias(label_name))


def code_country(entries: DataFrame) -> DataFrame:
    """Country codes (section ``i94cntyl``), invalid and collapsed codes kept."""
    return code_table(entries, "i94cntyl", "country", int_codes=True)


def code_port(entries: DataFrame) -> DataFrame:
    """Port codes (section ``i94prtl``) as strings with their full labels."""
    return code_table(entries, "i94prtl", "city", int_codes=False)


def code_state(entries: DataFrame) -> DataFrame:
    """State codes (section ``i94addrl``), including the catch-all ``99``."""
    return code_table(entries, "i94addrl", "state", int_codes=False)


def code_visa(entries: DataFrame) -> DataFrame:
    """Visa groups, listed only inside the ``I94VISA`` comment."""
    return code_table(entries, "i94visa", "type", int_codes=True)


def code_transport(entries: DataFrame) -> DataFrame:
    """Transport modes (section ``i94model``)."""
    return code_table(entries, "i94model", "mode", int_codes=True)


# --- reference SQL (DuckDB) stating each result over the raw catalog lines -------

PARSE_LABEL_CATALOG_SQL = with_ctes(*CATALOG_AND_CODES, body="""
SELECT file_name, line_no, section, code, label FROM catalog_entries
""")

# Entries by the kind of block they sit in (the opener line of their section).
_KIND_OF_SECTION = """
SELECT e.file_name, e.line_no, e.section, e.code, e.label FROM catalog_entries AS e
JOIN cat_state AS s ON e.file_name = s.file_name AND e.line_no = s.line_no
JOIN cat_open AS o ON o.file_name = s.file_name AND o.open_line = s.open_line
WHERE o.kind = '{kind}'
"""
PARSE_VALUE_SECTIONS_SQL = with_ctes(*CATALOG_AND_CODES, body=_KIND_OF_SECTION.format(kind="value"))
PARSE_COMMENT_LISTS_SQL = with_ctes(*CATALOG_AND_CODES, body=_KIND_OF_SECTION.format(kind="comment"))

CODE_COUNTRY_SQL = with_ctes(*CATALOG_AND_CODES, body="SELECT code, country FROM code_country")
CODE_PORT_SQL = with_ctes(*CATALOG_AND_CODES, body="SELECT code, city FROM code_port")
CODE_STATE_SQL = with_ctes(*CATALOG_AND_CODES, body="SELECT code, state FROM code_state")
CODE_VISA_SQL = with_ctes(*CATALOG_AND_CODES, body="SELECT code, type FROM code_visa")
CODE_TRANSPORT_SQL = with_ctes(*CATALOG_AND_CODES, body="SELECT code, mode FROM code_transport")
