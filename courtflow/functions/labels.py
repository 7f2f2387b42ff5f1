"""Label rules for community data, as native Spark column expressions.

Labels are published output, so their text is kept byte for byte.  Each rule
is data (integer bands, code maps, keyword lists) that a builder turns into
one Spark SQL ``CASE`` expression, wrapped as a ``Column``:

* ``band_label_sql`` - an int falls into the first half-open range that holds it;
* ``code_label_sql`` - a code is looked up in a map (one lookup per row);
* ``province``       - an exact alias, else the first keyword contained.

Rules take the name of the column they label.

NULL handling follows the argument type of each rule: text rules give
``其他`` ("other") for NULL, while the numeric code rules (person type,
credential type, payment type) keep NULL as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtflow.functions.text import (
    OTHER,
    blank_sql,
    day_part_sql,
    hour_token_sql,
    lenient_code_sql,
    lit,
    ref,
    strict_int_sql,
)

# ---------------------------------------------------------------------------
# Rule tables.  Values are published text and must not change.
# ---------------------------------------------------------------------------

# Length-of-stay bands on the hour count before "小时" (hours): [lo, hi) -> label.
STAY_HOUR_BANDS: Sequence[tuple[int, int, str]] = (
    (1, 2, "1-2小时"),
    (2, 4, "2-4小时"),
    (4, 12, "4-12小时"),
    (12, 24, "12-24小时"),
)
STAY_DAY_MARK = "天"  # "day": a stay of a day or more
STAY_HOUR_MARK = "小时"  # "hour"
STAY_MORE_THAN_A_DAY = "24小时以上"  # "over 24 hours"
STAY_UNDER_AN_HOUR = "1小时内"  # "within 1 hour"

# Entry-hour bands of parking stays: [lo, hi) -> label.
ENTRY_HOUR_BANDS: Sequence[tuple[int, int, str]] = (
    (0, 8, "0-08点"),
    (8, 10, "08-10点"),
    (10, 12, "10-12点"),
    (12, 14, "12-14点"),
    (14, 18, "14-18点"),
    (18, 22, "18-22点"),
    (22, 24, "22-24点"),
)

# Hour bands of door passages: as the entry bands, but 8-10 has no leading zero.
ACCESS_HOUR_BANDS: Sequence[tuple[int, int, str]] = (
    (0, 8, "0-08点"),
    (8, 10, "8-10点"),
    (10, 12, "10-12点"),
    (12, 14, "12-14点"),
    (14, 18, "14-18点"),
    (18, 22, "18-22点"),
    (22, 24, "22-24点"),
)

# Plate classes: plates longer than 7 characters are new-energy vehicles.
PLATE_NEW_ENERGY_MIN_LENGTH = 8
NEW_ENERGY = "新能源"  # new energy
NOT_NEW_ENERGY = "非新能源"  # not new energy
# New-energy subtype by the third plate character (case-sensitive).
PLATE_SUBTYPES: dict[str, str] = {
    "D": "纯电动",  # battery electric
    "F": "混合动力",  # hybrid
}

# Person type codes.
USER_TYPES: dict[int, str] = {
    1: "业主",  # owner
    2: "家属",  # family member
    3: "租客",  # tenant
    4: "访客",  # visitor
    5: "物业",  # property staff
    6: "快递",  # courier
    7: "外卖",  # food delivery
}

# Credential type codes.
CREDENTIAL_TYPES: dict[int, str] = {
    2: "卡片",  # card
    3: "卡片",  # card
    5: "车牌",  # number plate
    6: "指纹",  # fingerprint
    7: "人脸",  # face
    8: "二维码",  # QR code
    9: "蓝牙",  # Bluetooth
    10: "密码",  # password
    12: "NFC",
}

# Payment type codes.
PAYMENT_TYPES: dict[int, str] = {
    1: "月保停车",  # monthly parking
    2: "固定车位",  # fixed parking space
    3: "物业缴费",  # property fee
    4: "临时停车",  # temporary parking
    5: "预缴",  # prepayment
    6: "临时停车",  # temporary parking
}

# Province names: an exact alias first, then the first keyword contained.
PROVINCE_EXACT: dict[str, str] = {
    "深圳": "广东省",  # Shenzhen -> Guangdong Province
}
PROVINCE_KEYWORDS: Sequence[tuple[str, str]] = (
    ("北京", "北京市"),
    ("上海", "上海市"),
    ("天津", "天津市"),
    ("重庆", "重庆市"),
    ("内蒙古", "内蒙古自治区"),
    ("新疆", "新疆维吾尔自治区"),
    ("广西", "广西壮族自治区"),
    ("宁夏", "宁夏回族自治区"),
    ("西藏", "西藏自治区"),
)
# Names already ending in district, province or city stay; others get "省".
PROVINCE_SUFFIXES: Sequence[str] = ("区", "省", "市")
PROVINCE_SUFFIX = "省"

# Organisation levels, matched as exact text.
ORG_TYPES: dict[str, str] = {
    "1": "集团",  # group
    "2": "分公司",  # branch
    "3": "项目",  # project
}


# ---------------------------------------------------------------------------
# Builders
# ---------------------------------------------------------------------------


def _sql_value(v) -> str:
    return lit(v) if isinstance(v, str) else str(int(v))


def band_label_sql(value: str, bands: Sequence[tuple[int, int, str]], other: str = OTHER) -> str:
    """Label an int by the first half-open band [lo, hi) holding it; NULL or no band gives ``other``.

    The bands are expanded into a map from each covered integer to its label,
    so ``value`` (often a parsing expression) is evaluated once per row.
    """
    covered: dict[int, str] = {}
    for lo, hi, label in bands:
        for v in range(lo, hi):
            covered.setdefault(v, label)
    pairs = ", ".join(f"{v}, {lit(label)}" for v, label in covered.items())
    return f"coalesce(try_element_at(map({pairs}), {value}), {lit(other)})"


def code_label_sql(code: str, mapping: dict, other: str = OTHER, null_label: str | None = None) -> str:
    """Look a code up in ``mapping``; unknown codes give ``other``, NULL gives ``null_label``."""
    on_null = "CAST(NULL AS STRING)" if null_label is None else lit(null_label)
    pairs = ", ".join(f"{_sql_value(k)}, {lit(v)}" for k, v in mapping.items())
    return (f"CASE WHEN {code} IS NULL THEN {on_null} "
            f"ELSE coalesce(try_element_at(map({pairs}), {code}), {lit(other)}) END")


# ---------------------------------------------------------------------------
# Rules
# ---------------------------------------------------------------------------


def stay_band_sql(s: str) -> str:
    hours = strict_int_sql(f"substring_index({s}, {lit(STAY_HOUR_MARK)}, 1)")
    return (
        f"CASE WHEN {s} IS NULL THEN {lit(OTHER)} "
        f"WHEN contains({s}, {lit(STAY_DAY_MARK)}) THEN {lit(STAY_MORE_THAN_A_DAY)} "
        f"WHEN contains({s}, {lit(STAY_HOUR_MARK)}) THEN {band_label_sql(hours, STAY_HOUR_BANDS)} "
        f"ELSE {lit(STAY_UNDER_AN_HOUR)} END"
    )


def stay_band(stoptime: str) -> Column:
    """Length-of-stay band of a stay text such as '3小时12分钟' or '2天1小时'.

    Contains 天 -> over 24 hours.  Else, with 小时, the text before the first
    小时 as a strict integer picks an hour band (other values give 其他).
    With neither marker the stay is under an hour.  NULL gives 其他.
    """
    return F.expr(stay_band_sql(ref(stoptime)))


def entry_hour_band(intime: str) -> Column:
    """Entry-hour band of parking time text ('0-08点' .. '22-24点', else 其他)."""
    return F.expr(band_label_sql(hour_token_sql(ref(intime)), ENTRY_HOUR_BANDS))


def access_hour_band(updatetime: str) -> Column:
    """Hour band of door-passage time text ('8-10点' without a leading zero)."""
    return F.expr(band_label_sql(hour_token_sql(ref(updatetime)), ACCESS_HOUR_BANDS))


def day_label(timetext: str) -> Column:
    """Day part of time text (see ``text.day_part``)."""
    return F.expr(day_part_sql(ref(timetext)))


def plate_energy_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN {lit(OTHER)} "
            f"WHEN length({c}) >= {PLATE_NEW_ENERGY_MIN_LENGTH} THEN {lit(NEW_ENERGY)} "
            f"ELSE {lit(NOT_NEW_ENERGY)} END")


def plate_energy(carnum: str) -> Column:
    """New-energy class of a plate by its length in characters; NULL gives 其他."""
    return F.expr(plate_energy_sql(ref(carnum)))


def plate_subtype_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN {lit(OTHER)} "
            f"WHEN length({c}) < {PLATE_NEW_ENERGY_MIN_LENGTH} THEN {lit(NOT_NEW_ENERGY)} "
            f"ELSE {code_label_sql(f'substring({c}, 3, 1)', PLATE_SUBTYPES, null_label=OTHER)} END")


def plate_subtype(carnum: str) -> Column:
    """New-energy subtype of a plate by its third character; short plates are not new-energy."""
    return F.expr(plate_subtype_sql(ref(carnum)))


def user_type(usertype_text: str) -> Column:
    """Person type of a code text ('01' and '3.7' read as 1 and 3); non-numeric text gives NULL."""
    return F.expr(code_label_sql(lenient_code_sql(ref(usertype_text)), USER_TYPES))


def credential_type(code: str) -> Column:
    """Credential kind of an int code; NULL stays NULL."""
    return F.expr(code_label_sql(ref(code), CREDENTIAL_TYPES))


def payment_type(code: str) -> Column:
    """Payment type name of an int code; NULL stays NULL."""
    return F.expr(code_label_sql(ref(code), PAYMENT_TYPES))


def province_sql(p: str) -> str:
    arms = [f"WHEN {blank_sql(p)} THEN {lit(OTHER)}"]
    arms += [f"WHEN {p} = {lit(alias)} THEN {lit(label)}" for alias, label in PROVINCE_EXACT.items()]
    arms += [f"WHEN contains({p}, {lit(word)}) THEN {lit(label)}" for word, label in PROVINCE_KEYWORDS]
    ends = " OR ".join(f"endswith({p}, {lit(suffix)})" for suffix in PROVINCE_SUFFIXES)
    arms.append(f"WHEN {ends} THEN {p}")
    return f"CASE {' '.join(arms)} ELSE concat({p}, {lit(PROVINCE_SUFFIX)}) END"


def province(name: str) -> Column:
    """Normalised province name.

    Blank or NULL gives 其他; exact aliases map; else the first keyword
    contained names the province; else names ending in 区/省/市 stay and
    others get 省 appended.  Apply once: 其他 itself becomes 其他省.
    """
    return F.expr(province_sql(ref(name)))


def org_type(org_type_text: str) -> Column:
    """Organisation level of an exact code text; anything else, NULL included, gives 其他."""
    return F.expr(code_label_sql(ref(org_type_text), ORG_TYPES, null_label=OTHER))
