"""DuckDB reference SQL for the download-log and tax jobs.

Same conventions as `roll_sql`: one SELECT per job over the staged tables as
views, used by the tests as an independent statement of each result.
"""

from __future__ import annotations

from parcelflow.plans.roll_sql import ROLL_INFO_SQL, with_history

_FAILED = ("(body IS NULL OR (county = 'ALAMEDA' AND contains(body, 'System is temporarily unavailable')) "
           "OR (county = 'SACRAMENTO' AND contains(body, 'Exception')))")
_LOG = "(SELECT * FROM web_fetches QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1)"


def _latest_ok(kind: str, county: str) -> str:
    return (f"(SELECT county, parcel_id, body, fetched_at FROM web_fetches WHERE doc_kind = '{kind}' "
            f"AND county = '{county}' AND NOT {_FAILED} QUALIFY row_number() OVER "
            "(PARTITION BY county, parcel_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)")


def _html_amount(body: str, start: str, end: str) -> str:
    text = f"translate({body}, chr(13) || chr(10), '')"
    section = f"substr({text}, nullif(strpos({text}, '{start}'), 0) + {len(start)})"
    money = f"substr({section}, nullif(strpos({section}, '$'), 0) + 1)"
    run = f"replace(regexp_extract({money}, '^[0-9.,]+'), ',', '')"
    return (f"nullif(CASE WHEN contains({money}, '{end}') AND regexp_full_match({run}, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({run} AS DECIMAL(14,2)) END, 0)")


def _json_amount(doc: str, path: str) -> str:
    v = f"json_extract_string({doc}, '{path}')"
    return (f"(CASE WHEN json_valid({doc}) AND regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({v} AS DECIMAL(14,2)) END)")


_CUR_HTML = _html_amount("{d}", "DISPLAY CURRENT BILL RESULTS", "DISPLAY PRIOR YEAR DELINQUENT TAX INFORMATION")
_DEL_HTML = _html_amount("{d}", "DISPLAY PRIOR YEAR DELINQUENT TAX INFORMATION", "DISPLAY TAX HISTORY")
_CUR_JSON = _json_amount("{d}", "$.Bills[0].BillAmount")
_DEL_JSON = _json_amount("{d}", "$.Delinquent.RedemptionOutstanding")

DEDUPE_FETCH_LOG_SQL = f"SELECT fetch_id, county, parcel_id, doc_kind, url, body, fetched_at FROM {_LOG}"

FLAG_ERROR_RESPONSES_SQL = (f"SELECT fetch_id, county, parcel_id, doc_kind, coalesce({_FAILED}, false) AS failed "
                            f"FROM {_LOG}")

FETCH_QUEUE_STATUS_SQL = (
    f"SELECT county, doc_kind, count(*) AS attempts, count(*) FILTER (WHERE {_FAILED}) AS failed, "
    f"count(DISTINCT parcel_id) AS parcels, count(DISTINCT parcel_id) FILTER (WHERE NOT {_FAILED}) AS parcels_ok, "
    f"max(fetched_at) AS last_fetch FROM {_LOG} GROUP BY ALL")

RETRY_FAILED_FETCHES_SQL = (
    "SELECT county, parcel_id, doc_kind, count(*) AS failed_attempts, max(fetched_at) AS last_attempt, "
    "arg_max(url, [epoch_us(fetched_at), fetch_id]) AS url "
    f"FROM {_LOG} WHERE doc_kind IN ('tax_bill_html', 'tax_summary_json') GROUP BY ALL "
    f"HAVING bool_and({_FAILED})")

_FIRST_LINK = "nullif(regexp_extract(body, '(?s)(https://rentals\\.example/[^\"]*)', 1), '')"
_LISTING_URL = f"(CASE WHEN NOT contains({_FIRST_LINK}, '&') THEN {_FIRST_LINK} END)"

EXTRACT_LISTING_URLS_SQL = (
    f"SELECT fetch_id, county, parcel_id, {_LISTING_URL} AS listing_url FROM {_LOG} WHERE doc_kind = 'search_html'")

BUILD_LISTING_PAGES_SQL = (
    "SELECT county, parcel_id, url, body AS html_contents, fetched_at AS last_downloaded FROM web_fetches "
    "WHERE doc_kind = 'listing_html' AND body IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY county, parcel_id ORDER BY fetched_at DESC, fetch_id DESC) = 1")

_ADDRESS = ("(SELECT county, parcel_id, use_type, upper(address_street_num) AS address_street_num, "
            "upper(address_street_name) AS address_street_name, upper(address_unit_num) AS address_unit_num, "
            "upper(address_city) AS address_city, upper(address_zip) AS address_zip, "
            "upper(address_zip_extension) AS address_zip_extension FROM roll_info QUALIFY row_number() OVER "
            "(PARTITION BY county, parcel_id ORDER BY source_info_date DESC) = 1)")
_SEARCH = (f"(SELECT county, parcel_id, {_LISTING_URL} AS url, fetched_at AS last_downloaded FROM web_fetches "
           "WHERE doc_kind = 'search_html' QUALIFY row_number() OVER "
           "(PARTITION BY county, parcel_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)")
_ADDRESS_INFO = (
    "SELECT a.county, a.parcel_id, a.use_type, a.address_city AS city, a.address_street_name AS street_name, "
    "a.address_street_num AS street_number, a.address_unit_num AS unit_number, a.address_zip AS zipcode, "
    "a.address_zip_extension AS zipcode_extension, s.url, s.last_downloaded "
    f"FROM {_ADDRESS} a LEFT JOIN {_SEARCH} s USING (county, parcel_id)")

BUILD_ADDRESS_INFO_SQL = f"WITH roll_info AS ({ROLL_INFO_SQL}) {_ADDRESS_INFO}"

STALEST_ADDRESS_BATCH_SQL = (
    f"WITH roll_info AS ({ROLL_INFO_SQL}), ai AS ({_ADDRESS_INFO}) SELECT county, parcel_id, last_downloaded "
    "FROM ai ORDER BY last_downloaded ASC NULLS FIRST, county, parcel_id LIMIT 100")

_MERGED = (
    f"(SELECT s.county, s.parcel_id, CASE WHEN contains(s.body, '\"IsDelinquent\":true') "
    "AND right(regexp_replace(s.body, '\\s+$', ''), 1) = '}' AND d.body IS NOT NULL "
    "THEN substr(s.body, 1, length(regexp_replace(s.body, '\\s+$', '')) - 1) || ',\"Delinquent\":' || d.body "
    "|| substr(s.body, length(regexp_replace(s.body, '\\s+$', ''))) ELSE s.body END AS document, "
    f"s.fetched_at AS last_downloaded FROM {_latest_ok('tax_summary_json', 'SACRAMENTO')} s "
    f"LEFT JOIN {_latest_ok('tax_detail_json', 'SACRAMENTO')} d USING (county, parcel_id))")

MERGE_DELINQUENCY_DETAIL_SQL = f"SELECT county, parcel_id, document FROM {_MERGED}"

JSON_BILL_AMOUNTS_SQL = (
    f"SELECT county, parcel_id, {_CUR_JSON.format(d='document')} AS current_tax_bill, "
    f"{_DEL_JSON.format(d='document')} AS delinquent_tax_bill FROM {_MERGED}")

HTML_BILL_AMOUNTS_SQL = (
    f"SELECT fetch_id, {_CUR_HTML.format(d='body')} AS current_tax_bill, "
    f"{_DEL_HTML.format(d='body')} AS delinquent_tax_bill FROM {_LOG} "
    "WHERE doc_kind = 'tax_bill_html' AND body IS NOT NULL")

_DOCS = (f"(SELECT county, parcel_id, body AS html_contents, fetched_at AS last_downloaded "
         f"FROM {_latest_ok('tax_bill_html', 'ALAMEDA')} UNION ALL "
         f"SELECT county, parcel_id, document, last_downloaded FROM {_MERGED})")
_QUEUE = ("(SELECT county, parcel_id, use_type FROM roll_info QUALIFY row_number() OVER "
          "(PARTITION BY county, parcel_id ORDER BY source_info_date DESC) = 1)")
_TAX_INFO = (f"SELECT county, parcel_id, d.html_contents, d.last_downloaded, q.use_type "
             f"FROM {_QUEUE} q FULL OUTER JOIN {_DOCS} d USING (county, parcel_id)")
_STATUS = (
    "SELECT county, parcel_id, "
    f"CASE county WHEN 'ALAMEDA' THEN {_CUR_HTML.format(d='html_contents')} "
    f"WHEN 'SACRAMENTO' THEN {_CUR_JSON.format(d='html_contents')} END AS current_tax_bill, "
    f"CASE county WHEN 'ALAMEDA' THEN {_DEL_HTML.format(d='html_contents')} "
    f"WHEN 'SACRAMENTO' THEN {_DEL_JSON.format(d='html_contents')} END AS delinquent_tax_bill "
    "FROM tax_info WHERE last_downloaded IS NOT NULL")
_FLAGS = ("SELECT *, coalesce(delinquent_tax_bill > 10000, false) AS interesting_property FROM status")


def with_tax(body: str) -> str:
    """Prefix a query with roll_info, tax_info, status and flags CTEs."""
    return (f"WITH roll_info AS ({ROLL_INFO_SQL}), tax_info AS ({_TAX_INFO}), status AS ({_STATUS}), "
            f"flags AS ({_FLAGS}) {body}")


SEED_TAX_QUEUE_SQL = (f"WITH roll_info AS ({ROLL_INFO_SQL}) SELECT county, parcel_id, use_type, "
                      f"NULL::VARCHAR AS html_contents, NULL::TIMESTAMPTZ AS last_downloaded FROM {_QUEUE}")
BUILD_TAX_INFO_SQL = with_tax("SELECT * FROM tax_info")
EXTRACT_TAX_STATUS_SQL = with_tax("SELECT * FROM status")
FLAG_INTERESTING_SQL = with_tax("SELECT county, parcel_id, delinquent_tax_bill, interesting_property FROM flags")

_REPORT_COLS = ("use_type, address_street_num, address_street_name, address_unit_num, address_city, address_zip, "
                "owner_name, ma_street_address, ma_unit_number, ma_city, ma_state, ma_zip_code")
DELINQUENCY_REPORT_SQL = with_tax(
    f"SELECT county, parcel_id, current_tax_bill, delinquent_tax_bill, {_REPORT_COLS} FROM status "
    "JOIN roll_info USING (county, parcel_id) WHERE current_tax_bill IS NOT NULL "
    "AND delinquent_tax_bill IS NOT NULL AND source_info_date = '2023-08-01'")
RANK_BY_BILL_RATIO_SQL = with_tax(
    "SELECT *, row_number() OVER (ORDER BY bill_ratio ASC NULLS LAST, county, parcel_id) AS position FROM ("
    f"SELECT county, parcel_id, current_tax_bill, delinquent_tax_bill, {_REPORT_COLS}, "
    "current_tax_bill::DOUBLE / nullif(delinquent_tax_bill, 0)::DOUBLE AS bill_ratio FROM status "
    "JOIN roll_info USING (county, parcel_id) WHERE current_tax_bill IS NOT NULL "
    "AND delinquent_tax_bill IS NOT NULL AND source_info_date = '2023-08-01')")
COUNTY_DELINQUENCY_HISTORY_SQL = with_tax(
    f"SELECT county, parcel_id, current_tax_bill, delinquent_tax_bill, {_REPORT_COLS}, source_info_date "
    "FROM status JOIN roll_info USING (county, parcel_id) WHERE current_tax_bill IS NOT NULL "
    "AND delinquent_tax_bill IS NOT NULL AND county = 'SACRAMENTO'")

_NEWEST_ROWS = ("(SELECT r.* FROM roll_info r JOIN (SELECT county, max(source_info_date) AS source_info_date "
                "FROM roll_info GROUP BY county) n USING (county, source_info_date))")
PORTFOLIO_DELINQUENCY_SQL = with_tax(
    "SELECT county, owner_name, count(DISTINCT parcel_id) AS parcel_count, "
    "count(*) FILTER (WHERE delinquent_tax_bill > 0) AS delinquent_parcels, "
    "count(*) FILTER (WHERE interesting_property) AS interesting_parcels, "
    "coalesce(sum(delinquent_tax_bill) FILTER (WHERE delinquent_tax_bill > 0), 0)::DECIMAL(18,2) AS delinquent_total "
    f"FROM {_NEWEST_ROWS} r LEFT JOIN flags f USING (county, parcel_id) WHERE owner_name IS NOT NULL "
    "GROUP BY ALL HAVING count(*) FILTER (WHERE delinquent_tax_bill > 0) >= 1")
DELINQUENCY_SUMMARY_SQL = with_tax(
    "SELECT county, use_type, count(*) AS parcels, count(f.parcel_id) AS with_status, "
    "count(*) FILTER (WHERE delinquent_tax_bill > 0) AS delinquent_parcels, "
    "count(*) FILTER (WHERE interesting_property) AS interesting_parcels, "
    "coalesce(sum(delinquent_tax_bill) FILTER (WHERE delinquent_tax_bill > 0), 0)::DECIMAL(18,2) AS delinquent_total "
    f"FROM {_NEWEST_ROWS} r LEFT JOIN flags f USING (county, parcel_id) GROUP BY ALL")
PENDING_TAX_BATCH_SQL = with_tax(
    "SELECT county, parcel_id, use_type FROM tax_info WHERE last_downloaded IS NULL "
    "ORDER BY county, parcel_id LIMIT 100")


def _history_with_tax(columns: list[str], body: str) -> str:
    base = with_history(columns, "")
    return (f"{base.rstrip()}, tax_info AS ({_TAX_INFO}), status AS ({_STATUS}), flags AS ({_FLAGS}), "
            "newest AS (SELECT county, max(source_info_date) AS source_info_date FROM roll_info GROUP BY county) "
            f"{body}")


ATTACH_TAX_STATUS_SQL = _history_with_tax(
    ["use_type"],
    "SELECT h.county, h.parcel_id, h.source_info_date, f.current_tax_bill, f.delinquent_tax_bill, "
    "f.interesting_property FROM h LEFT JOIN newest n ON n.county = h.county "
    "AND n.source_info_date = h.source_info_date LEFT JOIN flags f ON n.county IS NOT NULL "
    "AND f.county = h.county AND f.parcel_id = h.parcel_id")

LEADS_WITH_TAX_STATUS_SQL = _history_with_tax(
    ["owner_name", "ma_street_address", "ma_city", "ma_state", "homeowners_exemption_value"],
    "SELECT h.county, h.parcel_id, owner_name_list[-1] AS owner_name_last, "
    "ma_street_address_list[-1] AS ma_street_address_last, ma_city_list[-1] AS ma_city_last, "
    "ma_state_list[-1] AS ma_state_last, f.current_tax_bill, f.delinquent_tax_bill, "
    "coalesce(f.interesting_property, false) AS interesting_property FROM h "
    "JOIN newest n ON n.county = h.county AND n.source_info_date = h.source_info_date "
    "LEFT JOIN flags f ON f.county = h.county AND f.parcel_id = h.parcel_id "
    "WHERE coalesce(len(ma_street_address_list) >= 2 AND ma_street_address_list[-1] <> ma_street_address_list[-2], "
    "false) AND NOT coalesce(len(owner_name_list) >= 2 AND owner_name_list[-1] <> owner_name_list[-2], false) "
    "AND homeowners_exemption_value_list[-1] = 7000")

STREAMING_TAX_STATUS_SQL = with_tax(
    "SELECT county, parcel_id, current_tax_bill, delinquent_tax_bill, interesting_property FROM flags")

_OBJ = "(json_valid({c}) AND json_type({c}) = 'OBJECT')"
READ_DOWNLOAD_REQUESTS_STREAM_SQL = (
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    "upper(trim(json_extract_string(key, '$.county'))) AS county, json_extract_string(value, '$.host') AS host, "
    "json_extract_string(value, '$.username') AS username, json_extract_string(value, '$.credential') AS credential, "
    "json_extract_string(value, '$.path') AS path FROM download_requests "
    f"WHERE {_OBJ.format(c='key')} AND {_OBJ.format(c='value')} "
    "QUALIFY row_number() OVER (PARTITION BY topic, \"partition\", \"offset\") = 1")

PUBLISH_DOWNLOAD_REQUESTS_SQL = (
    "SELECT json_object('county', county)::VARCHAR AS key, "
    "json_object('file_name', file_name, 'source_info_date', source_info_date, 'layout', layout)::VARCHAR AS value "
    "FROM roll_files")
