"""Positional field layouts of the delivered roll files.

Every field is a nullable string; position matters. Layout names match the
`layout` column of the file manifest.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Alameda secured roll, tab-separated, 39 fields in file order.
ALAMEDA_FIELDS = [
    "apn_long", "apn_short", "pri_tra", "sec_tra",
    "address_street_num", "address_street_name", "address_unit_num", "address_city",
    "address_zip", "address_zip_extension",
    "taxes_land_value", "taxes_improvement_value", "clca_land_value", "clca_improvement_value",
    "fixtures_value", "personal_property_value", "hpp_value", "homeowners_exemption_value",
    "other_exemption_value", "net_total_value",
    "last_doc_prefix", "last_doc_series", "last_doc_date", "last_doc_input_date",
    "owner_name", "ma_care_of", "ma_attn_name", "ma_street_address", "ma_unit_number",
    "ma_city_state", "ma_zip_code", "ma_zip_code_extension",
    "ma_barecode_walk_seq", "ma_barcode_check_digit", "ma_effective_date", "ma_source_code",
    "use_code", "econ_unit_flag", "apn_inactive_date",
]

# Sacramento secured roll, semicolon-separated, 29 fields in file order.
SACRAMENTO_FIELDS = [
    "mapb", "pg", "pcl", "psub", "tax_rate_area",
    "situs_number", "situs_street_sub", "situs_street", "situs_zip",
    "owner_code", "owner", "mail_address", "mail_city", "mail_state", "mail_zip", "care_of",
    "zoning", "land_use_code", "recording_date", "recording_page", "deed_type",
    "land", "im", "fixture", "pp", "ho_ex", "ex", "value_dt", "action_code",
]

# San Francisco owner extract, tab-separated, 25 fields in file order.
SF_OWNER_FIELDS = [
    "ctl_byte", "vol", "key", "block", "blk_n", "blk_s", "lot", "lot_n", "lot_s", "sequence",
    "owner_name", "entry_date", "entry_yy", "entry_mm", "entry_dd", "lot_status",
    "long_nm_cd", "new_lot_cd", "recrdrs_no", "recrdrs_bk", "recrdrs_pg", "rcrdr_pg_r",
    "trans_type", "signd_date", "updat_date",
]

# San Francisco secured-roll extract, tab-separated, 52 fields in file order.
SF_SECURED_FIELDS = [
    "ctlbyte", "rp1volume", "rp1prclid", "situs", "rollyear", "rp1stacde", "rp1lndval",
    "rp1impval", "rp1fxtval", "rp1pptval", "rp1exmvl1", "rp1exmvl2", "exemptype", "workyear",
    "workstatus", "workfvland", "workfvstr", "workfvfixt", "workfvoth", "workexhome",
    "workexoth", "workexmtyp", "valdate", "rebaseyrcd", "rebaseyr", "reprisrc", "repriprval",
    "reprisdate", "recurrsour", "recurrpric", "recurrsald", "wsratio", "reentry", "trancode",
    "trandate", "txsalecde", "txsaledat", "txsalenum", "leasehold", "rp1clacde", "rp1nbrcde",
    "qclpre", "remarkfla", "kitchen", "builtin", "storeycode", "sublevel", "roomsfx",
    "consttype", "baselot", "baselotsfx", "zone",
]

# San Francisco mailing extract, fixed width: (name, 1-based start, length).
SF_MAILING_SLICES = [("parcel_id", 1, 12), ("block", 20, 100)]

LAYOUTS = {
    "tab_39": ALAMEDA_FIELDS,
    "semicolon_29": SACRAMENTO_FIELDS,
    "owner_25": SF_OWNER_FIELDS,
    "secured_52": SF_SECURED_FIELDS,
}


def string_schema(fields: list[str]) -> T.StructType:
    """All-string schema for a positional layout."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
