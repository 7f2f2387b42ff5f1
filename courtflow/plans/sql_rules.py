"""The cleaning and label rules restated in plain SQL (DuckDB dialect).

The reports' reference SQL statements, kept beside each report, are built
from these fragments.  They are written independently of the Spark column
builders (as CASE expressions over the rule text, not generated from the
rule tables) so that comparing the two catches a mistake in either.
"""

from __future__ import annotations

OTHER = "'其他'"


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def all_present(*cols: str) -> str:
    return " AND ".join(present(c) for c in cols)


def day_window(c: str, run_date: str, previous: str) -> str:
    return f"({c} BETWEEN '{previous}' AND '{run_date}')"


def day_part(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR (length({c}) > 0 AND ltrim({c}, ' ') = '') THEN {OTHER} "
            f"ELSE split_part({c}, ' ', 1) END")


def strict_int(text: str) -> str:
    return f"TRY_CAST(regexp_extract({text}, '^([+-]?[0-9]+)$', 1) AS INTEGER)"


def _hour(c: str) -> str:
    return strict_int(f"split_part(split_part({c}, ' ', 2), ':', 1)")


def entry_band(c: str) -> str:
    h = _hour(c)
    return (f"CASE WHEN {h} >= 0 AND {h} < 8 THEN '0-08点' WHEN {h} >= 8 AND {h} < 10 THEN '08-10点' "
            f"WHEN {h} >= 10 AND {h} < 12 THEN '10-12点' WHEN {h} >= 12 AND {h} < 14 THEN '12-14点' "
            f"WHEN {h} >= 14 AND {h} < 18 THEN '14-18点' WHEN {h} >= 18 AND {h} < 22 THEN '18-22点' "
            f"WHEN {h} >= 22 AND {h} < 24 THEN '22-24点' ELSE {OTHER} END")


def access_band(c: str) -> str:
    return entry_band(c).replace("'08-10点'", "'8-10点'")


def stay_band(c: str) -> str:
    h = strict_int(f"split_part({c}, '小时', 1)")
    return (f"CASE WHEN {c} IS NULL THEN {OTHER} WHEN contains({c}, '天') THEN '24小时以上' "
            f"WHEN contains({c}, '小时') THEN (CASE WHEN {h} = 1 THEN '1-2小时' "
            f"WHEN {h} >= 2 AND {h} < 4 THEN '2-4小时' WHEN {h} >= 4 AND {h} < 12 THEN '4-12小时' "
            f"WHEN {h} >= 12 AND {h} < 24 THEN '12-24小时' ELSE {OTHER} END) ELSE '1小时内' END")


def plate_energy(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN {OTHER} WHEN length({c}) > 7 THEN '新能源' ELSE '非新能源' END"


def plate_subtype(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN {OTHER} WHEN length({c}) <= 7 THEN '非新能源' "
            f"WHEN substring({c}, 3, 1) = 'D' THEN '纯电动' WHEN substring({c}, 3, 1) = 'F' THEN '混合动力' "
            f"ELSE {OTHER} END")


def user_type(c: str) -> str:
    code = f"TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER)"
    return (f"CASE WHEN {code} IS NULL THEN NULL WHEN {code} = 1 THEN '业主' WHEN {code} = 2 THEN '家属' "
            f"WHEN {code} = 3 THEN '租客' WHEN {code} = 4 THEN '访客' WHEN {code} = 5 THEN '物业' "
            f"WHEN {code} = 6 THEN '快递' WHEN {code} = 7 THEN '外卖' ELSE {OTHER} END")


def payment_type(code: str) -> str:
    return (f"CASE WHEN {code} IS NULL THEN NULL WHEN {code} = 1 THEN '月保停车' WHEN {code} = 2 THEN '固定车位' "
            f"WHEN {code} = 3 THEN '物业缴费' WHEN {code} IN (4, 6) THEN '临时停车' WHEN {code} = 5 THEN '预缴' "
            f"ELSE {OTHER} END")


def credential_type(code: str) -> str:
    return (f"CASE WHEN {code} IS NULL THEN NULL WHEN {code} IN (2, 3) THEN '卡片' WHEN {code} = 5 THEN '车牌' "
            f"WHEN {code} = 6 THEN '指纹' WHEN {code} = 7 THEN '人脸' WHEN {code} = 8 THEN '二维码' "
            f"WHEN {code} = 9 THEN '蓝牙' WHEN {code} = 10 THEN '密码' WHEN {code} = 12 THEN 'NFC' ELSE {OTHER} END")


def province(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR regexp_full_match({c}, '[\\x00-\\x20]*') THEN {OTHER} "
            f"WHEN {c} = '深圳' THEN '广东省' "
            f"WHEN contains({c}, '北京') THEN '北京市' WHEN contains({c}, '上海') THEN '上海市' "
            f"WHEN contains({c}, '天津') THEN '天津市' WHEN contains({c}, '重庆') THEN '重庆市' "
            f"WHEN contains({c}, '内蒙古') THEN '内蒙古自治区' WHEN contains({c}, '新疆') THEN '新疆维吾尔自治区' "
            f"WHEN contains({c}, '广西') THEN '广西壮族自治区' WHEN contains({c}, '宁夏') THEN '宁夏回族自治区' "
            f"WHEN contains({c}, '西藏') THEN '西藏自治区' "
            f"WHEN ends_with({c}, '区') OR ends_with({c}, '省') OR ends_with({c}, '市') THEN {c} "
            f"ELSE {c} || '省' END")


def org_type(c: str) -> str:
    return f"CASE {c} WHEN '1' THEN '集团' WHEN '2' THEN '分公司' WHEN '3' THEN '项目' ELSE {OTHER} END"


def amount(c: str) -> str:
    t = f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (f"TRY_CAST(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN {t} END AS DECIMAL(38,6))")


def date_text(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d')"


PARKING_REQUIRED = ("carporttypetext", "exitmodetext", "entermodetext", "stoptime", "intime", "outtime",
                    "courtid", "carnum", "payedmoney")
CARD_REQUIRED = ("cardtype", "owneruuid", "ownertypetext", "courtid", "cardstatustext")
ACCESS_REQUIRED = ("userid", "usertype", "devicename", "updatetime", "courtuuid", "description")
AUTH_KEEP = (f"{present('usertype')} AND {present('courtuuid')} "
             f"AND starts_with(devicename, '[') AND starts_with(credencetype, '[')")


def count_report(table: str, where: str, select: dict[str, str]) -> str:
    """SELECT <keys>, COUNT(DISTINCT rowkey) AS countNum FROM table WHERE ... GROUP BY the keys."""
    cols = ", ".join(f"{expr} AS {name}" for name, expr in select.items())
    keys = ", ".join(str(i + 1) for i in range(len(select)))
    return f"SELECT {cols}, COUNT(DISTINCT rowkey) AS countNum FROM {table} WHERE {where} GROUP BY {keys}"
