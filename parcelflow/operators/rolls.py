"""Roll loading: raw positional lines to dated, typed parcel snapshot rows.

Each county's lines are normalised with one projection of native expressions,
tagged with their snapshot label from the file manifest, unioned, and
deduplicated to one row per (county, parcel_id, source_info_date). Rows are
partitioned by (county, parcel_id) once, and every later per-parcel step
(histories, latest values) reuses that partitioning. Where lines share a key, a
digest of the whole line decides, so the shuffle carries only the columns that
a job asks for and filters on county or snapshot run before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions.codes import (
    ALAMEDA_USE_CODE_BANDS, SACRAMENTO_ZONING_PREFIXES, classify_use_number, classify_zoning,
    parse_day_month_year, reformat_document_date,
)
from parcelflow.functions.text import UNICODE_WHITESPACE, clean, clean_upper, parse_long, split_city_state
from parcelflow.sources.layouts import ALAMEDA_FIELDS, SACRAMENTO_FIELDS, SF_MAILING_SLICES

KEY = ["county", "parcel_id"]
SNAPSHOT_KEY = ["county", "parcel_id", "source_info_date"]

# The ten assessed-value columns, loaded as longs.
VALUE_COLUMNS = [
    "taxes_land_value", "taxes_improvement_value", "clca_land_value", "clca_improvement_value",
    "fixtures_value", "personal_property_value", "hpp_value", "homeowners_exemption_value",
    "other_exemption_value", "net_total_value",
]
SITUS_COLUMNS = [
    "address_street_num", "address_street_name", "address_unit_num", "address_city",
    "address_zip", "address_zip_extension",
]
DOCUMENT_COLUMNS = ["last_doc_prefix", "last_doc_series", "last_doc_date", "last_doc_input_date"]

# The roll table's 42 columns in table order (Alameda names).
ROLL_COLUMNS = [
    "county", "parcel_id", "source_info_date", "use_type", "pri_tra", "sec_tra",
    *SITUS_COLUMNS, *VALUE_COLUMNS, *DOCUMENT_COLUMNS,
    "owner_name", "ma_care_of", "ma_attn_name", "ma_street_address", "ma_unit_number",
    "ma_city", "ma_state", "ma_zip_code", "ma_zip_code_extension",
    "ma_barecode_walk_seq", "ma_barcode_check_digit", "ma_effective_date", "ma_source_code",
    "use_code", "econ_unit_flag", "apn_inactive_date",
]
LONG_COLUMNS = set(VALUE_COLUMNS)
# Digest of a row's raw line; it decides between lines that share a key.
LINE = "line_digest"
ROLL_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c in LONG_COLUMNS else T.StringType(), True)
                            for c in ROLL_COLUMNS])

# Sacramento output columns (its subset of the roll table, in its own order).
SACRAMENTO_COLUMNS = [
    "county", "parcel_id", "source_info_date", "use_type", "use_code", "pri_tra",
    "address_street_num", "address_city", "address_street_name", "address_zip",
    "owner_name", "ma_street_address", "ma_city", "ma_state", "ma_zip_code", "ma_care_of",
    "taxes_land_value", "taxes_improvement_value", "homeowners_exemption_value",
    "other_exemption_value", "last_doc_date",
]

# Sacramento field to roll column, for fields copied after cleaning.
SACRAMENTO_TEXT_MAP = {
    "tax_rate_area": "pri_tra",
    "situs_number": "address_street_num",
    "situs_street_sub": "address_city",
    "situs_street": "address_street_name",
    "situs_zip": "address_zip",
    "owner": "owner_name",
    "mail_address": "ma_street_address",
    "mail_city": "ma_city",
    "mail_state": "ma_state",
    "mail_zip": "ma_zip_code",
    "care_of": "ma_care_of",
    "zoning": "use_code",
}
# Sacramento value fields and their roll columns, parsed as integers.
SACRAMENTO_VALUE_MAP = {
    "land": "taxes_land_value",
    "im": "taxes_improvement_value",
    "ho_ex": "homeowners_exemption_value",
    "ex": "other_exemption_value",
}
SACRAMENTO_PARCEL_PARTS = ["mapb", "pg", "pcl", "psub"]
SACRAMENTO_HEADER = "MAPB"
ALAMEDA = "ALAMEDA"
SACRAMENTO = "SACRAMENTO"
# Manifest layouts that load into the roll table, with the county each belongs to.
ROLL_LAYOUTS = {"tab_39": ALAMEDA, "semicolon_29": SACRAMENTO}


def snapshot_labels(manifest: DataFrame, county: str | None = None, layouts=None) -> DataFrame:
    """(file_name, source_info_date) of the manifest, optionally for one county or layouts."""
    m = manifest
    if county is not None:
        m = m.filter(F.col("county") == county)
    if layouts is not None:
        m = m.filter(F.col("layout").isin(list(layouts)))
    return m.select("file_name", "source_info_date")


def manifest_labels(manifest: DataFrame) -> DataFrame:
    """(file_name, source_info_date) of each delivered file.

    The planner broadcasts it as long as its size allows that.
    """
    return snapshot_labels(manifest)


def tag_snapshots(lines: DataFrame, manifest: DataFrame, county: str, labels: DataFrame | None = None) -> DataFrame:
    """Give each line of `county` its file's snapshot label; lines of unlisted files are dropped.

    `labels` is `manifest_labels(manifest)` when the caller has already checked it.
    """
    labels = labels if labels is not None else manifest_labels(manifest)
    return lines.join(labels, lines["source_file"] == labels["file_name"], "inner").drop("file_name")


def line_digest(fields: list[str]) -> Column:
    """MD5 of the raw fields, a missing one counting as empty.

    The array function also keeps the wide projection around it out of whole-stage
    code generation, which would make it one method too long for the JVM to compile.
    """
    whole = F.transform(F.array(*fields), lambda f: F.coalesce(f, F.lit("")))
    return F.md5(F.concat_ws("\t", whole).cast("binary")).alias(LINE)


def normalize_alameda(lines: DataFrame, manifest: DataFrame, bands=ALAMEDA_USE_CODE_BANDS,
                      labels: DataFrame | None = None) -> DataFrame:
    """Alameda tab-separated fields to the 42 roll columns and the line digest (not yet deduplicated)."""
    tagged = tag_snapshots(lines, manifest, ALAMEDA, labels).withColumn("_use_number", parse_long("use_code"))
    city, state = split_city_state("ma_city_state")
    exprs: dict[str, Column] = {
        "county": F.lit(ALAMEDA),
        "parcel_id": clean("apn_short"),
        "source_info_date": F.col("source_info_date"),
        "use_type": classify_use_number(F.col("_use_number"), bands),
        "address_street_num": clean_upper("address_street_num"),
        "ma_city": city,
        "ma_state": state,
    }
    for c in VALUE_COLUMNS:
        exprs[c] = parse_long(c)
    out = []
    for c in ROLL_COLUMNS:
        out.append((exprs[c] if c in exprs else clean(c)).alias(c))
    return tagged.select(*out, line_digest(ALAMEDA_FIELDS)).filter(F.col("parcel_id").isNotNull())


def sacramento_parcel_id() -> Column:
    """Concatenation of the cleaned map book, page, parcel and sub-parcel; NULL if any is NULL."""
    return F.concat(*[clean(p) for p in SACRAMENTO_PARCEL_PARTS])


def is_sacramento_header() -> Column:
    return F.coalesce(clean("mapb") == SACRAMENTO_HEADER, F.lit(False))


def normalize_sacramento(lines: DataFrame, manifest: DataFrame, prefixes=SACRAMENTO_ZONING_PREFIXES,
                         extras: dict[str, Column] | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Sacramento semicolon fields to its 21 roll columns and the line digest, without header and blank rows.

    `extras` adds further named expressions over the raw fields after the roll
    columns; they ride through the same filters.
    """
    tagged = tag_snapshots(lines, manifest, SACRAMENTO, labels)
    kept = tagged.filter(clean("mapb").isNotNull() & ~is_sacramento_header())
    exprs: dict[str, Column] = {
        "county": F.lit(SACRAMENTO),
        "parcel_id": sacramento_parcel_id(),
        "source_info_date": F.col("source_info_date"),
        "use_type": classify_zoning(clean("zoning"), prefixes),
        "last_doc_date": reformat_document_date("value_dt"),
    }
    for src, dst in SACRAMENTO_TEXT_MAP.items():
        exprs[dst] = clean(src)
    for src, dst in SACRAMENTO_VALUE_MAP.items():
        exprs[dst] = parse_long(src)
    extra_cols = [e.alias(n) for n, e in (extras or {}).items()]
    return (kept.select(*[exprs[c].alias(c) for c in SACRAMENTO_COLUMNS], *extra_cols, line_digest(SACRAMENTO_FIELDS))
            .filter(F.col("parcel_id").isNotNull()))


def to_roll_columns(df: DataFrame) -> DataFrame:
    """Project any county's rows onto the 42 roll columns and the line digest, if they have one; missing columns
    are typed NULLs."""
    have = set(df.columns)
    cols = []
    for c in ROLL_COLUMNS:
        if c in have:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("long" if c in LONG_COLUMNS else "string").alias(c))
    return df.select(*cols, *([LINE] if LINE in have else []))


def first_lines(rows: DataFrame) -> DataFrame:
    """One row per (county, parcel_id, source_info_date): the one whose line has the least digest.

    Exact repeats count once, and every load picks the same line whatever the
    file order or partitioning.
    """
    # The partitioning leaves the date out, so that later group-bys and windows on
    # (county, parcel_id) need no second shuffle; the window names it, so that
    # filters on the date move below the shuffle.
    placed = rows.repartition("parcel_id", "county")
    w = Window.partitionBy("parcel_id", "county", "source_info_date").orderBy(LINE)
    return placed.withColumn("_before", F.lag(LINE).over(w)).filter(F.col("_before").isNull()).drop("_before")


def dedupe_snapshots(rows: DataFrame) -> DataFrame:
    """`first_lines` without the digest."""
    return first_lines(rows).drop(LINE)


def build_roll_info(alameda_lines: DataFrame, sacramento_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """All counties' snapshot rows in one table under the 42 roll columns, one row per key."""
    labels = manifest_labels(manifest)
    union = to_roll_columns(normalize_alameda(alameda_lines, manifest, labels=labels)).unionByName(
        to_roll_columns(normalize_sacramento(sacramento_lines, manifest, labels=labels)))
    return dedupe_snapshots(union)


def line_keys(alameda_lines: DataFrame, sacramento_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """(county, parcel_id, source_info_date) of every line that the roll table keeps, repeats included.

    Reads only the fields that make the key (file name, APN or the four
    Sacramento id parts), so jobs that need keys alone scan a few columns
    instead of the whole line.
    """
    labels = manifest_labels(manifest)
    ala = (tag_snapshots(alameda_lines, manifest, ALAMEDA, labels)
           .select(F.lit(ALAMEDA).alias("county"), clean("apn_short").alias("parcel_id"), "source_info_date"))
    sac = (tag_snapshots(sacramento_lines, manifest, SACRAMENTO, labels)
           .filter(clean("mapb").isNotNull() & ~is_sacramento_header())
           .select(F.lit(SACRAMENTO).alias("county"), sacramento_parcel_id().alias("parcel_id"), "source_info_date"))
    return ala.unionByName(sac).filter(F.col("parcel_id").isNotNull())


def roll_keys(alameda_lines: DataFrame, sacramento_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct (county, parcel_id, source_info_date) of the roll table."""
    return line_keys(alameda_lines, sacramento_lines, manifest).distinct()


def file_parcel_counts(alameda_lines: DataFrame, sacramento_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file_name, rows_loaded): distinct parcels among the lines of each file that the roll table keeps."""
    labels = manifest_labels(manifest)
    ala = (tag_snapshots(alameda_lines, manifest, ALAMEDA, labels)
           .select(F.col("source_file").alias("file_name"), clean("apn_short").alias("parcel_id")))
    sac = (tag_snapshots(sacramento_lines, manifest, SACRAMENTO, labels)
           .filter(clean("mapb").isNotNull() & ~is_sacramento_header())
           .select(F.col("source_file").alias("file_name"), sacramento_parcel_id().alias("parcel_id")))
    return ala.unionByName(sac).groupBy("file_name").agg(F.count_distinct("parcel_id").alias("rows_loaded"))


def load_county(lines: DataFrame, manifest: DataFrame, county: str) -> DataFrame:
    """One county's deduplicated rows in that county's own column set."""
    if county == ALAMEDA:
        return dedupe_snapshots(normalize_alameda(lines, manifest))
    if county == SACRAMENTO:
        return dedupe_snapshots(normalize_sacramento(lines, manifest))
    raise ValueError(f"no roll layout for county {county!r}")


# Sacramento deed and recording view: cleaned text and integer fields.
DEED_TEXT_FIELDS = ["owner_code", "zoning", "land_use_code", "recording_date", "recording_page", "deed_type"]
DEED_LONG_FIELDS = ["fixture", "pp", "ex"]


def deed_details(sacramento_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Recording and deed fields for every loaded Sacramento parcel snapshot.

    The deed fields ride along with the normal Sacramento load so that the
    same line is chosen per key as in the roll table.
    """
    extras = {f"_deed_{c}": clean(c) for c in DEED_TEXT_FIELDS}
    extras.update({f"_deed_{c}": parse_long(c) for c in DEED_LONG_FIELDS})
    extras["_deed_action_code"] = clean("action_code")
    deduped = dedupe_snapshots(normalize_sacramento(sacramento_lines, manifest, extras=extras))
    return deduped.select("county", "parcel_id", "source_info_date", "use_type",
                          *[F.col(f"_deed_{c}").alias(c) for c in DEED_TEXT_FIELDS + DEED_LONG_FIELDS],
                          F.col("_deed_action_code").alias("action_code"))


def clean_all_fields(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Every field stripped of surrounding whitespace, empty as NULL; repeats kept."""
    return lines.select(*[clean(f).alias(f) for f in fields])


def slice_mailing(lines: DataFrame, slices=SF_MAILING_SLICES, keep=()) -> DataFrame:
    """Fixed-width mailing lines to parcel id and mailing block, after the columns named in `keep`.

    A field that starts beyond the end of a short line is NULL; characters are
    Unicode code points.
    """
    line = F.col("line")
    out = []
    for name, start, length in slices:
        piece = clean(F.substring(line, start, length))
        out.append(F.when(F.char_length(line) >= start, piece).alias(name))
    return lines.select(*keep, *out)


# ---- quarantine -------------------------------------------------------------------

def _problem(problem: str, field: Column | str | None, raw: Column | None) -> Column:
    return F.struct(F.lit(problem).alias("problem"),
                    (F.lit(field) if isinstance(field, str) or field is None else field).cast("string").alias("field"),
                    (raw if raw is not None else F.lit(None)).cast("string").alias("raw_value"))


def _cleaned(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Raw fields plus `_c_<field>`, each field cleaned once, for the checks to reference."""
    return lines.select("*", *[clean(f).alias(f"_c_{f}") for f in fields])


def _all_blank(fields: list[str]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f"_c_{f}").isNull()
    return cond


def _not_integer(f: str) -> Column:
    x = F.col(f"_c_{f}")
    return x.isNotNull() & ~x.rlike(r"^[+-]?[0-9]+$")


def _with_problems(staged: DataFrame, problems: Column) -> DataFrame:
    cleaned = [c for c in staged.columns if c.startswith("_c_") or c == "_empty" or c == "_header"]
    return staged.select("*", problems.alias("problems")).drop(*cleaned)


def _any_not_integer(fields) -> Column:
    """True if any of the raw fields is neither blank nor an integer."""
    found = F.exists(F.array(*fields), lambda v: ~F.btrim(v, F.lit(UNICODE_WHITESPACE)).rlike(r"^([+-]?[0-9]+)?$"))
    return F.coalesce(found, F.lit(False))


def alameda_line_problems(lines: DataFrame) -> DataFrame:
    """The Alameda lines that break a rule, with their `problems` array.

    Good lines go first, by one short test, so that only the others are checked field by field.
    """
    bad = lines.filter(clean("apn_short").isNull() | _any_not_integer(VALUE_COLUMNS))
    staged = _cleaned(bad, ALAMEDA_FIELDS)
    staged = staged.withColumn("_empty", _all_blank(ALAMEDA_FIELDS))
    empty = F.col("_empty")
    checks = [F.when(~empty & F.col("_c_apn_short").isNull(), _problem("missing_parcel_id", "apn_short", None))]
    for c in VALUE_COLUMNS:
        checks.append(F.when(~empty & _not_integer(c), _problem("not_an_integer", c, F.col(c))))
    problems = F.when(empty, F.array(_problem("empty_row", None, None))).otherwise(
        F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return _with_problems(staged, problems)


def sacramento_line_problems(lines: DataFrame) -> DataFrame:
    """The Sacramento lines that break a rule, with their `problems` array; good lines go first, as for Alameda."""
    date = clean("value_dt")
    bad = lines.filter(sacramento_parcel_id().isNull() | is_sacramento_header() | _any_not_integer(SACRAMENTO_VALUE_MAP)
                       | (date.isNotNull() & parse_day_month_year(date).isNull()))
    staged = _cleaned(bad, SACRAMENTO_FIELDS)
    staged = (staged.withColumn("_empty", _all_blank(SACRAMENTO_FIELDS))
              .withColumn("_header", F.coalesce(F.col("_c_mapb") == SACRAMENTO_HEADER, F.lit(False))))
    empty, header = F.col("_empty"), F.col("_header")
    first_missing = F.coalesce(*[F.when(F.col(f"_c_{p}").isNull(), F.lit(p)) for p in SACRAMENTO_PARCEL_PARTS])
    plain = ~empty & ~header
    checks = [F.when(plain & first_missing.isNotNull(), _problem("missing_parcel_id", first_missing, None))]
    for src in SACRAMENTO_VALUE_MAP:
        checks.append(F.when(plain & _not_integer(src), _problem("not_an_integer", src, F.col(src))))
    dt = F.col("_c_value_dt")
    checks.append(F.when(plain & dt.isNotNull() & parse_day_month_year(dt).isNull(),
                         _problem("bad_date", "value_dt", F.col("value_dt"))))
    problems = (F.when(header, F.array(_problem("header_row", None, None)))
                .when(empty, F.array(_problem("empty_row", None, None)))
                .otherwise(F.filter(F.array(*checks), lambda x: x.isNotNull())))
    return _with_problems(staged, problems)


def rejected_lines(flagged: DataFrame) -> DataFrame:
    """Lines carrying at least one problem, one row per (line, problem).

    Explode emits nothing for an empty array, so no filter is needed (a filter
    on the computed array would be pushed down as a copy of the whole problem
    expression).
    """
    return (flagged.select("*", F.explode("problems").alias("p"))
            .select("*", "p.problem", "p.field", "p.raw_value")
            .drop("p", "problems"))


def problem_counts(rejected: DataFrame) -> DataFrame:
    """Lines showing each (source_file, problem, field, raw_value), repeats included."""
    return (rejected.groupBy("source_file", "problem", "field", "raw_value")
            .agg(F.count(F.lit(1)).alias("n")))
