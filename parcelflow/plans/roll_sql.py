"""DuckDB reference SQL for the roll, history and owner jobs.

Each constant is one SELECT over the staged tables registered as views under
their own names (`roll_files`, `alameda_roll_lines`, `sacramento_roll_lines`,
...). The tests run them in DuckDB and compare with the Spark jobs; they are a
second, independent statement of what each job returns. The text is assembled
from small SQL fragments at import time so the shared roll definition is
written once.
"""

from __future__ import annotations

from parcelflow.operators.rolls import (
    ROLL_COLUMNS, SACRAMENTO_COLUMNS, SACRAMENTO_TEXT_MAP, SACRAMENTO_VALUE_MAP, VALUE_COLUMNS,
)
from parcelflow.sources.layouts import ALAMEDA_FIELDS, SACRAMENTO_FIELDS

LONG = set(VALUE_COLUMNS)


def _line(fields: list[str]) -> str:
    """Digest of the raw line; the least one is kept among lines that share a key."""
    return "md5(concat_ws(chr(9), " + ", ".join(f"coalesce(l.{f}, '')" for f in fields) + ")) AS line_digest"


def _c(x: str) -> str:
    """Cleaned text: surrounding whitespace stripped, empty as NULL."""
    return f"nullif(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '')"


def _n(x: str) -> str:
    """Sign-and-digits text as BIGINT, else NULL."""
    c = _c(x)
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


def _use_type(x: str) -> str:
    n = _n(x)
    return (f"(CASE WHEN {n} IS NULL THEN 'UNKNOWN' WHEN {n} < 1000 THEN 'EXEMPT' "
            f"WHEN {n} < 2000 THEN 'RESIDENTIAL_SF' WHEN {n} < 3000 THEN 'RESIDENTIAL_MF' "
            f"WHEN {n} < 4000 THEN 'COMMERCIAL_SHOPPING' WHEN {n} < 5000 THEN 'INDUSTRIAL' "
            f"WHEN {n} < 6000 THEN 'RURAL' WHEN {n} < 7000 THEN 'INSTITUTIONAL' "
            f"WHEN {n} BETWEEN 7300 AND 7430 THEN 'COMMERCIAL_CONDO' WHEN {n} <= 8000 THEN 'COMMERCIAL_RESIDENTIAL' "
            f"WHEN {n} <= 9000 THEN 'COMMERCIAL_IMPROVED' ELSE 'COMMERCIAL_MISC' END)")


def _zoning(x: str) -> str:
    z = _c(x)
    return (f"(CASE WHEN {z} IS NULL THEN 'UNKNOWN_NULL' "
            f"WHEN starts_with({z}, 'C-1') THEN 'COMMERCIAL_LIGHT' WHEN starts_with({z}, 'C-2') THEN 'COMMERCIAL_SHOPPING' "
            f"WHEN starts_with({z}, 'C-3') THEN 'COMMERCIAL_BUSINESS' WHEN starts_with({z}, 'C-4') THEN 'COMMERCIAL_HEAVY' "
            f"WHEN starts_with({z}, 'R-1') THEN 'RESIDENTIAL_SF' WHEN starts_with({z}, 'R-2') THEN 'RESIDENTIAL_MULTI_SF' "
            f"WHEN starts_with({z}, 'RD') THEN 'RESIDENTIAL_UNKNOWN' WHEN starts_with({z}, 'R-') THEN 'COMMERCIAL_RESIDENTIAL' "
            f"WHEN starts_with({z}, 'M-1') THEN 'LIGHT_INDUSTRIAL' WHEN starts_with({z}, 'M-2') THEN 'HEAVY_INDUSTRIAL' "
            f"WHEN starts_with({z}, 'RMX') THEN 'COMMERCIAL_MIXED' WHEN starts_with({z}, 'ARP-F') THEN 'FLOODPLAIN' "
            f"ELSE 'UNKNOWN' END)")


def _dmy_date(d: str) -> str:
    """DATE from d-MMM-yy text (two-digit years from 69 up in the 1900s), else NULL."""
    yy = f"TRY_CAST(split_part({d}, '-', 3) AS INTEGER)"
    mon = (f"list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], "
           f"upper(split_part({d}, '-', 2)))")
    day = f"TRY_CAST(split_part({d}, '-', 1) AS INTEGER)"
    year = f"(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END)"
    return (f"(CASE WHEN regexp_full_match({d}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(printf('%04d-%02d-%02d', {year}, {mon}, {day}) AS DATE) END)")


def _doc_date(x: str) -> str:
    d = _c(x)
    return f"coalesce(strftime({_dmy_date(d)}, '%Y%m%d'), {d})"


def _alameda_select() -> str:
    exprs = {
        "county": "'ALAMEDA'",
        "parcel_id": _c("l.apn_short"),
        "source_info_date": "m.source_info_date",
        "use_type": _use_type("l.use_code"),
        "address_street_num": f"upper({_c('l.address_street_num')})",
        "ma_city": _c("regexp_extract(" + _c("l.ma_city_state") + ", '(?s)^(.*) [^ ]*$', 1)"),
        "ma_state": f"regexp_extract({_c('l.ma_city_state')}, '([^ ]*)$', 1)",
    }
    for v in VALUE_COLUMNS:
        exprs[v] = _n(f"l.{v}")
    cols = [f"{exprs.get(c, _c('l.' + c))} AS {c}" for c in ROLL_COLUMNS] + [_line(ALAMEDA_FIELDS)]
    return ("SELECT " + ", ".join(cols) +
            " FROM alameda_roll_lines l JOIN roll_files m ON m.file_name = l.source_file"
            f" WHERE {_c('l.apn_short')} IS NOT NULL")


def _sacramento_select(extra: dict[str, str] | None = None) -> str:
    parts = ["mapb", "pg", "pcl", "psub"]
    exprs = {
        "county": "'SACRAMENTO'",
        "parcel_id": " || ".join(_c(f"l.{p}") for p in parts),
        "source_info_date": "m.source_info_date",
        "use_type": _zoning("l.zoning"),
        "last_doc_date": _doc_date("l.value_dt"),
    }
    for src, dst in SACRAMENTO_TEXT_MAP.items():
        exprs[dst] = _c(f"l.{src}")
    for src, dst in SACRAMENTO_VALUE_MAP.items():
        exprs[dst] = _n(f"l.{src}")
    cols = [f"{exprs[c]} AS {c}" for c in SACRAMENTO_COLUMNS]
    cols += [f"{e} AS {n}" for n, e in (extra or {}).items()] + [_line(SACRAMENTO_FIELDS)]
    not_null = " AND ".join(f"{_c('l.' + p)} IS NOT NULL" for p in parts)
    return ("SELECT " + ", ".join(cols) +
            " FROM sacramento_roll_lines l JOIN roll_files m ON m.file_name = l.source_file"
            f" WHERE {_c('l.mapb')} IS DISTINCT FROM 'MAPB' AND {not_null}")


def _dedupe(select: str) -> str:
    return (f"SELECT * EXCLUDE (line_digest) FROM ({select}) QUALIFY row_number() OVER "
            "(PARTITION BY county, parcel_id, source_info_date ORDER BY line_digest) = 1")


def _roll_union() -> str:
    sac_cols = ", ".join(c if c in SACRAMENTO_COLUMNS else
                         (f"NULL::BIGINT AS {c}" if c in LONG else f"NULL::VARCHAR AS {c}") for c in ROLL_COLUMNS)
    return f"{_alameda_select()} UNION ALL SELECT {sac_cols}, line_digest FROM ({_sacramento_select()})"


LOAD_ALAMEDA_ROLL_SQL = _dedupe(_alameda_select())
LOAD_SACRAMENTO_ROLL_SQL = _dedupe(_sacramento_select())
ROLL_INFO_SQL = _dedupe(_roll_union())

_DEED_TEXT = ["owner_code", "zoning", "land_use_code", "recording_date", "recording_page", "deed_type"]
_DEED_LONG = ["fixture", "pp", "ex"]
_deed_extra = {f"d_{c}": _c(f"l.{c}") for c in _DEED_TEXT}
_deed_extra.update({f"d_{c}": _n(f"l.{c}") for c in _DEED_LONG})
_deed_extra["d_action_code"] = _c("l.action_code")
DEED_DETAILS_SQL = (
    "SELECT county, parcel_id, source_info_date, use_type, "
    + ", ".join(f"d_{c} AS {c}" for c in _DEED_TEXT + _DEED_LONG) + ", d_action_code AS action_code FROM ("
    + _dedupe(_sacramento_select(_deed_extra)) + ")")


def with_roll(body: str) -> str:
    """Prefix a query with the roll table as a CTE named roll_info."""
    return f"WITH roll_info AS ({ROLL_INFO_SQL}) {body}"


SNAPSHOT_COUNTS_SQL = with_roll(
    "SELECT county, source_info_date, count(*) AS rows FROM roll_info GROUP BY ALL")

ROLL_AS_OF_SQL = with_roll(
    "SELECT * FROM roll_info WHERE county = 'SACRAMENTO' AND source_info_date <= '2021'")

_OCCUPIED = ("coalesce(address_street_num IS NOT NULL AND address_street_name IS NOT NULL "
             "AND ma_street_address IS NOT NULL AND contains(ma_street_address, address_street_num) "
             "AND contains(ma_street_address, address_street_name), false)")

FLAG_OWNER_OCCUPANCY_SQL = with_roll(
    f"SELECT county, parcel_id, source_info_date, {_OCCUPIED} AS owner_lives_in_property FROM roll_info")

HISTORY_COLUMNS = [*ROLL_COLUMNS[3:], "owner_lives_in_property"]
_LIST_TYPES = {c: ("BIGINT" if c in LONG else "BOOLEAN" if c == "owner_lives_in_property" else "VARCHAR")
               for c in HISTORY_COLUMNS}


def _history(columns: list[str]) -> str:
    """History rows (county, parcel_id, source_info_date, <c>_list ...) as a SELECT over CTE `r`."""
    lists = ", ".join(
        f"coalesce(list(r.{c} ORDER BY r.source_info_date) FILTER (WHERE r.{c} IS NOT NULL), "
        f"[]::{_LIST_TYPES[c]}[]) AS {c}_list" for c in columns)
    return (
        "SELECT s.county, s.parcel_id, s.source_info_date, " + lists +
        " FROM (SELECT f.county, f.parcel_id, c.source_info_date FROM "
        "(SELECT county, parcel_id, min(source_info_date) AS first_date FROM r GROUP BY ALL) f "
        "JOIN (SELECT DISTINCT county, source_info_date FROM r) c "
        "ON c.county = f.county AND c.source_info_date >= f.first_date) s "
        "JOIN r ON r.county = s.county AND r.parcel_id = s.parcel_id AND r.source_info_date <= s.source_info_date "
        "GROUP BY s.county, s.parcel_id, s.source_info_date")


def with_history(columns: list[str], body: str) -> str:
    """Prefix a query with the roll (`roll_info`, `r` with occupancy) and history (`h`) CTEs."""
    return (f"WITH roll_info AS ({ROLL_INFO_SQL}), r AS (SELECT *, {_OCCUPIED} AS owner_lives_in_property "
            f"FROM roll_info), h AS ({_history(columns)}) {body}")


def _changed(lst: str) -> str:
    return f"coalesce(len({lst}) >= 2 AND {lst}[-1] <> {lst}[-2], false)"


HISTORY_AS_OF_SQL = with_history(HISTORY_COLUMNS, "SELECT * FROM h")

PARCEL_HISTORY_SQL = (
    f"WITH roll_info AS ({ROLL_INFO_SQL}), r AS (SELECT *, {_OCCUPIED} AS owner_lives_in_property FROM roll_info) "
    "SELECT county, parcel_id, list(source_info_date ORDER BY source_info_date) AS source_info_date_list, "
    + ", ".join(f"coalesce(list({c} ORDER BY source_info_date) FILTER (WHERE {c} IS NOT NULL), "
                f"[]::{_LIST_TYPES[c]}[]) AS {c}_list" for c in HISTORY_COLUMNS)
    + " FROM r GROUP BY county, parcel_id")

_SAME = ["use_type", "pri_tra", "sec_tra", "address_street_num", "address_street_name", "address_unit_num",
         "address_city", "address_zip", "address_zip_extension"]
_LAST = ["owner_name", "ma_street_address", "ma_unit_number", "ma_city", "ma_state", "ma_zip_code",
         "homeowners_exemption_value"]
LATEST_VALUES_SQL = with_history(
    _SAME + _LAST,
    "SELECT county, parcel_id, source_info_date, "
    + ", ".join(f"{c}_list[-1] AS {c}" for c in _SAME) + ", "
    + ", ".join(f"{c}_list[-1] AS {c}_last" for c in _LAST) + " FROM h")

_CHANGE = ["owner_name", "ma_street_address", "ma_city", "ma_state", "last_doc_date"]
CHANGE_FLAGS_SQL = with_history(
    _CHANGE, "SELECT county, parcel_id, source_info_date, "
    + ", ".join(f"{_changed(c + '_list')} AS {c}_change" for c in _CHANGE) + " FROM h")

_LEFT_CITY = ("coalesce(address_city_list[-1] = ma_city_list[-2] "
              "AND address_city_list[-1] <> ma_city_list[-1], false)")
MAIL_LEFT_CITY_SQL = with_history(
    ["address_city", "ma_city"],
    f"SELECT county, parcel_id, source_info_date, {_LEFT_CITY} AS ma_different_city FROM h")

_LEFT_ADDR = ("coalesce(contains(ma_street_address_list[-2], address_street_num_list[-1]) "
              "AND contains(ma_street_address_list[-2], address_street_name_list[-1]) "
              "AND (NOT contains(ma_street_address_list[-1], address_street_num_list[-1]) "
              "OR NOT contains(ma_street_address_list[-1], address_street_name_list[-1])), false)")
MAIL_LEFT_ADDRESS_SQL = with_history(
    ["address_street_num", "address_street_name", "ma_street_address"],
    f"SELECT county, parcel_id, source_info_date, {_LEFT_ADDR} AS ma_different_addr FROM h")

_MOVE_OUT = "coalesce(owner_lives_in_property_list[-2] AND NOT owner_lives_in_property_list[-1], false)"
OWNER_MOVE_OUT_SQL = with_history(
    ["owner_lives_in_property"],
    f"SELECT county, parcel_id, source_info_date, {_MOVE_OUT} AS owner_move_out FROM h")

FUTURE_SALE_LABEL_SQL = with_history(
    ["last_doc_date"],
    "SELECT county, parcel_id, source_info_date, lead(" + _changed("last_doc_date_list")
    + ") OVER (PARTITION BY county, parcel_id ORDER BY source_info_date) AS future_sale FROM h")

MOVED_OWNER_LEADS_SQL = with_history(
    ["address_street_num", "address_street_name", "address_city", "address_zip", "owner_name",
     "ma_street_address", "ma_unit_number", "ma_city", "ma_state", "ma_zip_code", "homeowners_exemption_value"],
    "SELECT parcel_id, address_street_num_list[-1] AS address_street_num, "
    "address_street_name_list[-1] AS address_street_name, address_city_list[-1] AS address_city, "
    "address_zip_list[-1] AS address_zip, owner_name_list[-1] AS owner_name_last, "
    "ma_street_address_list[-1] AS ma_street_address_last, ma_unit_number_list[-1] AS ma_unit_number_last, "
    "ma_city_list[-1] AS ma_city_last, ma_state_list[-1] AS ma_state_last, ma_zip_code_list[-1] AS ma_zip_code_last, "
    "owner_name_list, ma_street_address_list FROM h "
    "WHERE county = 'SACRAMENTO' AND source_info_date = '2023' "
    f"AND {_changed('ma_street_address_list')} AND NOT {_changed('owner_name_list')} "
    "AND homeowners_exemption_value_list[-1] = 7000")

OWNERSHIP_TURNOVER_SQL = with_history(
    ["owner_name", "last_doc_date", "owner_lives_in_property"],
    "SELECT county, source_info_date, count(*) AS parcels, "
    f"count(*) FILTER (WHERE {_changed('owner_name_list')}) AS owner_changes, "
    f"count(*) FILTER (WHERE {_changed('last_doc_date_list')}) AS doc_changes, "
    f"count(*) FILTER (WHERE {_MOVE_OUT}) AS move_outs FROM h GROUP BY ALL")

_NEWEST = "(SELECT county, max(source_info_date) AS source_info_date FROM roll_info GROUP BY county)"

BUILD_OWNER_PORTFOLIOS_SQL = with_roll(
    "SELECT county, source_info_date, owner_name, ma_street_address AS street_address, ma_city AS city, "
    "ma_state AS state, ma_unit_number AS unit_number, ma_zip_code AS zipcode, "
    "ma_zip_code_extension AS zipcode_extension, ma_care_of AS care_of, ma_attn_name AS attn_name, "
    "list(DISTINCT parcel_id ORDER BY parcel_id) AS owned_properties FROM roll_info "
    "WHERE owner_name IS NOT NULL GROUP BY ALL")

DISTINCT_OWNER_COUNTS_SQL = with_roll(
    "SELECT county, parcel_id, use_type, count(DISTINCT owner_name) AS distinct_owners, "
    "count(DISTINCT ma_street_address) AS distinct_owner_address FROM roll_info GROUP BY ALL")

OWNER_PARCEL_COUNTS_SQL = with_roll(
    "SELECT owner_name, ma_street_address, "
    "CASE WHEN ma_city IS NULL AND ma_state IS NULL THEN NULL ELSE concat_ws(' ', ma_city, ma_state) END "
    "AS ma_city_state, count(DISTINCT (county, parcel_id)) AS parcel_count "
    f"FROM roll_info JOIN {_NEWEST} n USING (county, source_info_date) WHERE owner_name IS NOT NULL GROUP BY ALL")

PARCEL_REGISTRY_SQL = with_roll("SELECT DISTINCT parcel_id, county FROM roll_info")

_LATEST_ROW = ("(SELECT * FROM roll_info QUALIFY row_number() OVER "
               "(PARTITION BY county, parcel_id ORDER BY source_info_date DESC) = 1)")
ADDRESS_TABLE_SQL = with_roll(
    "SELECT county, parcel_id, use_type, upper(address_street_num) AS address_street_num, "
    "upper(address_street_name) AS address_street_name, upper(address_unit_num) AS address_unit_num, "
    "upper(address_city) AS address_city, upper(address_zip) AS address_zip, "
    f"upper(address_zip_extension) AS address_zip_extension FROM {_LATEST_ROW}")

OWNER_TABLE_SQL = with_roll(
    "SELECT DISTINCT county, upper(owner_name) AS owner_name, upper(ma_care_of) AS ma_care_of, "
    "upper(ma_attn_name) AS ma_attn_name, upper(ma_street_address) AS ma_street_address, "
    "upper(ma_unit_number) AS ma_unit_number, ma_city, ma_state, upper(ma_zip_code) AS ma_zip_code, "
    "upper(ma_zip_code_extension) AS ma_zip_code_extension FROM roll_info WHERE owner_name IS NOT NULL")

VALUE_TABLE_SQL = with_roll(
    "SELECT county, parcel_id, " + ", ".join(VALUE_COLUMNS)
    + f", last_doc_prefix, last_doc_series, last_doc_date, last_doc_input_date FROM {_LATEST_ROW}")

TOP_OWNERS_BY_PARCELS_SQL = with_roll(
    "SELECT county, rank::INTEGER AS rank, owner_name, parcel_count FROM ("
    "SELECT county, owner_name, count(DISTINCT parcel_id) AS parcel_count, row_number() OVER "
    "(PARTITION BY county ORDER BY count(DISTINCT parcel_id) DESC, owner_name) AS rank "
    f"FROM roll_info JOIN {_NEWEST} n USING (county, source_info_date) WHERE owner_name IS NOT NULL "
    "GROUP BY county, owner_name) WHERE rank <= 10")

PARCEL_CHURN_SQL = with_roll(
    "SELECT c.county, c.source_info_date, c.prev AS prev_source_info_date, "
    "(SELECT count(*) FROM roll_info a WHERE a.county = c.county AND a.source_info_date = c.source_info_date "
    " AND NOT EXISTS (SELECT 1 FROM roll_info b WHERE b.county = a.county AND b.parcel_id = a.parcel_id "
    " AND b.source_info_date = c.prev)) AS added, "
    "(SELECT count(*) FROM roll_info a WHERE a.county = c.county AND a.source_info_date = c.prev "
    " AND NOT EXISTS (SELECT 1 FROM roll_info b WHERE b.county = a.county AND b.parcel_id = a.parcel_id "
    " AND b.source_info_date = c.source_info_date)) AS removed, "
    "(SELECT count(*) FROM roll_info a JOIN roll_info b ON a.county = b.county AND a.parcel_id = b.parcel_id "
    " WHERE a.county = c.county AND a.source_info_date = c.source_info_date AND b.source_info_date = c.prev) AS kept "
    "FROM (SELECT county, source_info_date, lag(source_info_date) OVER "
    "(PARTITION BY county ORDER BY source_info_date) AS prev FROM (SELECT DISTINCT county, source_info_date "
    "FROM roll_info)) c WHERE c.prev IS NOT NULL")

ASSESSED_VALUE_CHANGE_SQL = with_roll(
    "SELECT * FROM (SELECT county, parcel_id, source_info_date, lag(source_info_date) OVER w AS prev_source_info_date, "
    "taxes_land_value + taxes_improvement_value AS assessed_value, "
    "lag(taxes_land_value + taxes_improvement_value) OVER w AS prev_assessed_value, "
    "(taxes_land_value + taxes_improvement_value) - lag(taxes_land_value + taxes_improvement_value) OVER w AS change "
    "FROM roll_info WINDOW w AS (PARTITION BY county, parcel_id ORDER BY source_info_date)) "
    "WHERE prev_source_info_date IS NOT NULL")

ABSENTEE_OWNER_SHARE_SQL = with_roll(
    "SELECT county, source_info_date, address_city, count(*) AS parcels, "
    f"count(*) FILTER (WHERE NOT {_OCCUPIED}) AS absentee, "
    f"(count(*) FILTER (WHERE NOT {_OCCUPIED}))::DOUBLE / count(*) AS absentee_share FROM roll_info GROUP BY ALL")

OWNER_PORTFOLIO_CHANGES_SQL = with_roll(
    ", held AS (SELECT DISTINCT county, owner_name, parcel_id, source_info_date FROM roll_info "
    "WHERE owner_name IS NOT NULL), "
    "cal AS (SELECT * FROM (SELECT county, source_info_date, lag(source_info_date) OVER "
    "(PARTITION BY county ORDER BY source_info_date) AS prev FROM (SELECT DISTINCT county, source_info_date "
    "FROM roll_info)) WHERE prev IS NOT NULL) "
    "SELECT county, source_info_date, prev_source_info_date, owner_name, "
    "count(*) FILTER (WHERE kind = 'gained') AS parcels_gained, "
    "count(*) FILTER (WHERE kind = 'lost') AS parcels_lost FROM ("
    "SELECT c.county, c.source_info_date, c.prev AS prev_source_info_date, h.owner_name, 'gained' AS kind "
    "FROM cal c JOIN held h ON h.county = c.county AND h.source_info_date = c.source_info_date "
    "WHERE NOT EXISTS (SELECT 1 FROM held p WHERE p.county = c.county AND p.source_info_date = c.prev "
    "AND p.owner_name = h.owner_name AND p.parcel_id = h.parcel_id) "
    "UNION ALL "
    "SELECT c.county, c.source_info_date, c.prev, p.owner_name, 'lost' "
    "FROM cal c JOIN held p ON p.county = c.county AND p.source_info_date = c.prev "
    "WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.county = c.county AND h.source_info_date = c.source_info_date "
    "AND h.owner_name = p.owner_name AND h.parcel_id = p.parcel_id)) GROUP BY ALL")
