"""Point-in-time parcel histories, latest values, change flags and sale labels.

Plan shape, whatever the number of snapshots:

1. One shuffle: group the roll by (county, parcel_id) and collect that
   parcel's rows as a date-sorted array of structs. A parcel has at most one
   row per snapshot, so every group is bounded by the number of delivered
   files, however skewed owners or cities are.
2. A broadcast join to the snapshot calendar (one row per county snapshot,
   bounded by the manifest) expands each parcel to every calendar date at or
   after its first row, including dates where it is missing, which a window
   over the roll alone would lose.
3. Plain projections with higher-order array functions derive each list as
   "non-NULL values of rows dated at or before d", then latest values, change
   flags and the next-date label. The label needs no window: the calendar
   row carries the next date, and the list at that date is one more filter.

Only the columns a caller asks for are collected, so narrow reports do not pay
for the 40-column arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.text import contains_text
from parcelflow.operators.broadcast import bounded_broadcast
from parcelflow.operators.rolls import KEY, ROLL_COLUMNS, SITUS_COLUMNS

OCCUPIED = "owner_lives_in_property"
# The 39 roll columns after source_info_date, then the occupancy flag.
HISTORY_COLUMNS = [*ROLL_COLUMNS[3:], OCCUPIED]

# Latest values that keep their column name, and those that take `_last`.
LATEST_SAME_NAME = ["use_type", "pri_tra", "sec_tra", *SITUS_COLUMNS]
LATEST_SUFFIXED = ["owner_name", "ma_street_address", "ma_unit_number", "ma_city", "ma_state",
                   "ma_zip_code", "homeowners_exemption_value"]
CHANGE_COLUMNS = ["owner_name", "ma_street_address", "ma_city", "ma_state", "last_doc_date"]
FLAG_COLUMNS = [
    "owner_name_change", "ma_street_address_change", "ma_city_change", "ma_state_change",
    "last_doc_date_change", "ma_different_city", "ma_different_addr", "owner_move_out",
]
TAX_COLUMNS = ["current_tax_bill", "delinquent_tax_bill", "interesting_property"]
# History lists kept in the parcel feature table: all but the same-name latest values.
FEATURE_LISTS = [c for c in HISTORY_COLUMNS if c not in LATEST_SAME_NAME]


def owner_occupancy() -> Column:
    """True when the mailing street contains both the situs number and street name.

    Substrings count (number 12 matches 112 OAK ST); any missing part gives false.
    """
    num, street, mail = F.col("address_street_num"), F.col("address_street_name"), F.col("ma_street_address")
    return (num.isNotNull() & street.isNotNull() & mail.isNotNull()
            & contains_text(mail, num) & contains_text(mail, street))


def flag_owner_occupancy(roll: DataFrame) -> DataFrame:
    """The roll with `owner_lives_in_property` added."""
    return roll.withColumn(OCCUPIED, owner_occupancy())


def snapshot_calendar(roll: DataFrame) -> DataFrame:
    """(county, source_info_date, next_date, is_newest) for every snapshot with rows.

    Labels are ordered as text within a county. The table has one row per
    county snapshot, so the window over county is tiny.
    """
    return _with_next_date(roll.select("county", "source_info_date").distinct())


def _with_next_date(cal: DataFrame) -> DataFrame:
    w = Window.partitionBy("county").orderBy("source_info_date")
    return (cal.withColumn("next_date", F.lead("source_info_date").over(w))
            .withColumn("is_newest", F.col("next_date").isNull()))


def calendar_of(grouped: DataFrame) -> DataFrame:
    """The snapshot calendar read off collected parcel rows.

    Built from the same grouped plan as the spine, so Spark reuses that
    shuffle instead of deriving the roll a second time. The dates are taken
    from the parcel's first date on (all of them) so that the aggregate keeps
    the same output columns in both branches, which is what lets the
    exchange be reused.
    """
    own_dates = F.filter(F.transform("rows", lambda r: r["source_info_date"]),
                         lambda d: d >= F.col("first_date"))
    dates = grouped.select("county", F.explode(own_dates).alias("source_info_date")).distinct()
    return _with_next_date(dates)


def newest_snapshots(roll: DataFrame) -> DataFrame:
    """(county, source_info_date) of each county's newest snapshot."""
    return roll.groupBy("county").agg(F.max("source_info_date").alias("source_info_date"))


def _needs_occupancy(columns) -> bool:
    return OCCUPIED in columns


def collect_parcel_rows(roll: DataFrame, columns) -> DataFrame:
    """(county, parcel_id, first_date, rows): each parcel's rows as a date-sorted struct array."""
    src = flag_owner_occupancy(roll) if _needs_occupancy(columns) else roll
    row = F.struct(F.col("source_info_date"), *[F.col(c) for c in columns])
    return src.groupBy(*KEY).agg(
        F.min("source_info_date").alias("first_date"),
        F.sort_array(F.collect_list(row)).alias("rows"))


def history_spine(roll: DataFrame, columns, calendar: DataFrame | None = None,
                  tax_flags: DataFrame | None = None) -> DataFrame:
    """Parcel rows joined to every calendar date at or after the parcel's first row.

    Output: county, parcel_id, source_info_date, next_date, is_newest, rows,
    and `_visible`, the rows dated at or before source_info_date. `calendar` is
    `snapshot_calendar` of the same roll or of its keys alone; without it the
    dates are read off the grouped rows, which sorts and groups these twice.

    With `tax_flags` (see `attach_tax_status`), the newest snapshot's rows carry
    their parcel's bills. These join once per parcel, before the calendar repeats
    its rows for every snapshot, as the join may have to sort what it meets.
    """
    grouped = collect_parcel_rows(roll, columns)
    cal = bounded_broadcast((calendar if calendar is not None else calendar_of(grouped))
                            .withColumnRenamed("county", "_cal_county"))
    billed = grouped if tax_flags is None else grouped.join(tax_flags.select(*KEY, *TAX_COLUMNS), KEY, "left")
    spine = billed.join(cal, (billed["county"] == cal["_cal_county"])
                        & (cal["source_info_date"] >= billed["first_date"]), "inner").drop("_cal_county")
    visible = F.filter("rows", lambda r: r["source_info_date"] <= F.col("source_info_date"))
    return spine.select(*KEY, "source_info_date", "next_date", "is_newest", "rows", visible.alias("_visible"),
                        *_newest_bills(tax_flags))


def _newest_bills(tax_flags: DataFrame | None) -> list[Column]:
    return [] if tax_flags is None else [F.when(F.col("is_newest"), F.col(c)).alias(c) for c in TAX_COLUMNS]


def values_of(rows: Column | str, c: str) -> Column:
    """Non-NULL values of field `c` over a struct array, in array order."""
    return F.array_compact((F.col(rows) if isinstance(rows, str) else rows)[c])


def cur(lst: Column) -> Column:
    return F.try_element_at(lst, F.lit(-1))


def prev(lst: Column) -> Column:
    return F.try_element_at(lst, F.lit(-2))


def changed(lst: Column) -> Column:
    """True when the last two values differ; false with fewer than two."""
    return F.coalesce((F.size(lst) >= 2) & (cur(lst) != prev(lst)), F.lit(False))


def history_lists(spine: DataFrame, columns) -> list[Column]:
    return [values_of("_visible", c).alias(f"{c}_list") for c in columns]


def history_as_of(roll: DataFrame, columns=HISTORY_COLUMNS, calendar: DataFrame | None = None) -> DataFrame:
    """For each county snapshot and each parcel seen by then, lists of its non-NULL past values."""
    spine = history_spine(roll, columns, calendar)
    return spine.select(*KEY, "source_info_date", *history_lists(spine, columns))


def parcel_history(roll: DataFrame, columns=HISTORY_COLUMNS) -> DataFrame:
    """One row per parcel: its snapshot dates and lists of non-NULL values over all its rows."""
    grouped = collect_parcel_rows(roll, columns)
    return grouped.select(
        *KEY,
        F.transform("rows", lambda r: r["source_info_date"]).alias("source_info_date_list"),
        *[values_of("rows", c).alias(f"{c}_list") for c in columns])


# ---- derived values over the lists ----------------------------------------------

def _latest_exprs(lists: dict[str, Column]) -> dict[str, Column]:
    out = {c: cur(lists[c]) for c in LATEST_SAME_NAME if c in lists}
    out.update({f"{c}_last": cur(lists[c]) for c in LATEST_SUFFIXED if c in lists})
    return out


def mail_left_city(lists: dict[str, Column]) -> Column:
    """Latest situs city equals the previous mailing city and differs from the latest one."""
    city, ma_city = cur(lists["address_city"]), lists["ma_city"]
    return F.coalesce((city == prev(ma_city)) & (city != cur(ma_city)), F.lit(False))


def mail_left_address(lists: dict[str, Column]) -> Column:
    """Previous mailing street held the latest situs number and street; the latest lacks one."""
    num, street = cur(lists["address_street_num"]), cur(lists["address_street_name"])
    before, now = prev(lists["ma_street_address"]), cur(lists["ma_street_address"])
    was_home = F.contains(before, num) & F.contains(before, street)
    left = ~F.contains(now, num) | ~F.contains(now, street)
    return F.coalesce(was_home & left, F.lit(False))


def owner_move_out(lists: dict[str, Column]) -> Column:
    """Occupancy went from true at the previous row to false at the latest."""
    occ = lists[OCCUPIED]
    return F.coalesce(prev(occ) & ~cur(occ), F.lit(False))


def flag_exprs(lists: dict[str, Column]) -> dict[str, Column]:
    """The change flags that the given history lists allow; each looks at a list's last two values."""
    out = {f"{c}_change": changed(lists[c]) for c in CHANGE_COLUMNS if c in lists}
    if {"address_city", "ma_city"} <= lists.keys():
        out["ma_different_city"] = mail_left_city(lists)
    if {"address_street_num", "address_street_name", "ma_street_address"} <= lists.keys():
        out["ma_different_addr"] = mail_left_address(lists)
    if OCCUPIED in lists:
        out["owner_move_out"] = owner_move_out(lists)
    return out


def future_sale() -> Column:
    """The next calendar date's document-date change; NULL at the county's newest date."""
    upto_next = F.filter("rows", lambda r: r["source_info_date"] <= F.col("next_date"))
    return F.when(F.col("next_date").isNotNull(), changed(values_of(upto_next, "last_doc_date")))


def features_frame(roll: DataFrame, columns=HISTORY_COLUMNS, calendar: DataFrame | None = None,
                   tax_flags: DataFrame | None = None) -> DataFrame:
    """Spine with one column per list (`<c>_list`), ready for derived values.

    Keeps `rows`, `next_date` and `is_newest` for labels and tax attachment, and the bills of `tax_flags`.
    """
    spine = history_spine(roll, columns, calendar, tax_flags)
    return spine.select(*KEY, "source_info_date", "next_date", "is_newest", "rows",
                        *history_lists(spine, columns), *(TAX_COLUMNS if tax_flags is not None else []))


def _lists(frame: DataFrame, columns) -> dict[str, Column]:
    return {c: F.col(f"{c}_list") for c in columns}


def latest_values(roll: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    cols = [*LATEST_SAME_NAME, *LATEST_SUFFIXED]
    frame = features_frame(roll, cols, calendar)
    exprs = _latest_exprs(_lists(frame, cols))
    return frame.select(*KEY, "source_info_date", *[e.alias(n) for n, e in exprs.items()])


def change_flags(roll: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    frame = features_frame(roll, CHANGE_COLUMNS, calendar)
    exprs = flag_exprs(_lists(frame, CHANGE_COLUMNS))
    return frame.select(*KEY, "source_info_date", *[exprs[f"{c}_change"].alias(f"{c}_change")
                                                    for c in CHANGE_COLUMNS])


def flag_only(roll: DataFrame, name: str, columns, fn, calendar: DataFrame | None = None) -> DataFrame:
    frame = features_frame(roll, columns, calendar)
    return frame.select(*KEY, "source_info_date", fn(_lists(frame, columns)).alias(name))


def mail_left_city_flags(roll: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    return flag_only(roll, "ma_different_city", ["address_city", "ma_city"], mail_left_city, calendar)


def mail_left_address_flags(roll: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    return flag_only(roll, "ma_different_addr",
                     ["address_street_num", "address_street_name", "ma_street_address"], mail_left_address, calendar)


def owner_move_out_flags(roll: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    return flag_only(roll, "owner_move_out",
                     ["address_street_num", "address_street_name", "ma_street_address", OCCUPIED],
                     owner_move_out, calendar)


def future_sale_labels(roll: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    frame = history_spine(roll, ["last_doc_date"], calendar)
    return frame.select(*KEY, "source_info_date", future_sale().alias("future_sale"))


FEATURE_COLUMNS = [
    *KEY, "source_info_date",
    *LATEST_SAME_NAME, *[f"{c}_last" for c in LATEST_SUFFIXED],
    *[f"{c}_list" for c in FEATURE_LISTS],
    *FLAG_COLUMNS, "future_sale", *TAX_COLUMNS,
]


def attach_tax_status(frame: DataFrame, tax_flags: DataFrame | None, dates: dict[str, str] | None = None) -> DataFrame:
    """Bills and delinquency flag on each county's newest snapshot rows; NULL elsewhere.

    `dates` names another snapshot for some counties.

    `tax_flags` has (county, parcel_id, current_tax_bill, delinquent_tax_bill,
    interesting_property), one row per parcel. The history side is already
    hash-partitioned by (county, parcel_id), so only the tax side moves, and
    no rows are added for parcels without history.
    """
    if tax_flags is None:
        return frame.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                   zip(TAX_COLUMNS, ["decimal(14,2)", "decimal(14,2)", "boolean"])])
    t = tax_flags.select(F.col("county").alias("_t_county"), F.col("parcel_id").alias("_t_parcel"), *TAX_COLUMNS)
    billed = frame["is_newest"]
    for county, date in (dates or {}).items():
        billed = F.when(frame["county"] == county, frame["source_info_date"] == date).otherwise(billed)
    cond = (frame["county"] == t["_t_county"]) & (frame["parcel_id"] == t["_t_parcel"]) & billed
    return frame.join(t, cond, "left").drop("_t_county", "_t_parcel")


def parcel_features(roll: DataFrame, tax_flags: DataFrame | None = None, columns=HISTORY_COLUMNS,
                    keep=(), calendar: DataFrame | None = None) -> DataFrame:
    """The parcel feature table: latest values, history lists, flags, label and tax status.

    With `columns` narrowed, only outputs computable from those lists appear.
    `keep` names extra spine columns to retain, such as `is_newest`.
    """
    frame = features_frame(roll, columns, calendar, tax_flags)
    lists = _lists(frame, columns)
    derived = {**_latest_exprs(lists), **flag_exprs(lists)}
    if "last_doc_date" in columns:
        derived["future_sale"] = future_sale()
    keep_lists = [f"{c}_list" for c in FEATURE_LISTS if c in columns]
    base = frame.select(*KEY, "source_info_date", "is_newest", *keep_lists,
                        *[e.alias(n) for n, e in derived.items()], *(TAX_COLUMNS if tax_flags is not None else []))
    full = base if tax_flags is not None else attach_tax_status(base, None)
    order = [c for c in FEATURE_COLUMNS if c in full.columns]
    return full.select(*order, *keep)


# Homeowner exemption amount of an owner-occupied home.
HOMEOWNER_EXEMPTION = 7000


def lead_condition(exemption: int = HOMEOWNER_EXEMPTION) -> Column:
    """Mailing street changed, owner unchanged, homeowner exemption still claimed."""
    return (F.col("ma_street_address_change") & ~F.col("owner_name_change")
            & F.coalesce(F.col("homeowners_exemption_value_last") == exemption, F.lit(False)))


def moved_owner_leads(features: DataFrame, county: str, date: str, exemption: int = HOMEOWNER_EXEMPTION) -> DataFrame:
    """Parcels whose mailing street changed while the owner and homeowner exemption stayed.

    These owners most likely moved out and may sell or rent the property.
    """
    return (features
            .filter((F.col("county") == county) & (F.col("source_info_date") == date))
            .filter(lead_condition(exemption))
            .select("parcel_id", "address_street_num", "address_street_name", "address_city", "address_zip",
                    "owner_name_last", "ma_street_address_last", "ma_unit_number_last", "ma_city_last",
                    "ma_state_last", "ma_zip_code_last", "owner_name_list", "ma_street_address_list"))


# Columns the lead report needs from the history.
LEAD_COLUMNS = ["address_street_num", "address_street_name", "address_city", "address_zip",
                "owner_name", "ma_street_address", "ma_unit_number", "ma_city", "ma_state",
                "ma_zip_code", "homeowners_exemption_value"]
