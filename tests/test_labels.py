"""Label rules on hand-picked edge cases; expected labels are written out by hand."""

from __future__ import annotations

import pytest

from courtflow.functions import labels
from courtflow.functions.text import day_part, decimal_amount

CASES = {
    "stay_band": (labels.stay_band, "string", [
        ("25分钟", "1小时内"), ("", "1小时内"), ("junk", "1小时内"), ("1小时59分钟", "1-2小时"),
        ("2小时", "2-4小时"), ("+3小时", "2-4小时"), ("4小时", "4-12小时"), ("11小时", "4-12小时"),
        ("12小时", "12-24小时"), ("23小时", "12-24小时"), ("24小时", "其他"), ("0小时30分钟", "其他"),
        ("1.5小时", "其他"), (" 3小时", "其他"), ("小时", "其他"), ("0天1小时", "24小时以上"),
        ("-1小时", "其他"), ("x小时", "其他"), (None, "其他"),
    ]),
    "entry_hour_band": (labels.entry_hour_band, "string", [
        ("2024-01-14 00:00:00", "0-08点"), ("2024-01-14 07:59:59", "0-08点"), ("2024-01-14 08:00:00", "08-10点"),
        ("2024-01-14 9", "08-10点"), ("x 10:00", "10-12点"), ("x 12:00", "12-14点"), ("x 14:00", "14-18点"),
        ("x 18:00", "18-22点"), ("x 22:00", "22-24点"), ("x 24:00", "其他"), ("x -1:00", "其他"),
        ("2024-01-14", "其他"), ("2024-01-14T09:00:00", "其他"), ("2024-01-14  09:00:00", "其他"),
        ("2024-01-14 9:00\n", "08-10点"), (None, "其他"),
    ]),
    "access_hour_band": (labels.access_hour_band, "string", [
        ("2024-01-14 08:00:00", "8-10点"), ("2024-01-14 07:00:00", "0-08点"), ("2024-01-14 23:59:59", "22-24点"),
        (None, "其他"),
    ]),
    "day": (day_part, "string", [
        ("2024-01-14 09:00:00", "2024-01-14"), ("junk", "junk"), ("2024-01-14T09:00:00", "2024-01-14T09:00:00"),
        ("", ""), (" a", ""), (" ", "其他"), ("   ", "其他"), ("\t", "\t"), (None, "其他"),
    ]),
    "plate_energy": (labels.plate_energy, "string", [
        ("粤B12345", "非新能源"), ("粤BD12345", "新能源"), ("粤B12345 ", "新能源"), ("", "非新能源"), (None, "其他"),
    ]),
    "plate_subtype": (labels.plate_subtype, "string", [
        ("粤BD12345", "纯电动"), ("粤BF12345", "混合动力"), ("粤Bd12345", "其他"), ("粤B12345D", "其他"),
        ("粤BD1234", "非新能源"), (None, "其他"),
    ]),
    "user_type": (labels.user_type, "string", [
        ("1", "业主"), ("2", "家属"), ("3", "租客"), ("4", "访客"), ("5", "物业"), ("6", "快递"), ("7", "外卖"),
        ("8", "其他"), ("0", "其他"), ("01", "业主"), ("3.7", "租客"), ("x", None), (" 2", None), ("", None),
        ("99999999999", None), (None, None),
    ]),
    "credential_type": (labels.credential_type, "int", [
        (2, "卡片"), (3, "卡片"), (5, "车牌"), (6, "指纹"), (7, "人脸"), (8, "二维码"), (9, "蓝牙"), (10, "密码"),
        (12, "NFC"), (11, "其他"), (None, None),
    ]),
    "payment_type": (labels.payment_type, "int", [
        (1, "月保停车"), (2, "固定车位"), (3, "物业缴费"), (4, "临时停车"), (5, "预缴"), (6, "临时停车"), (7, "其他"),
        (0, "其他"), (None, None),
    ]),
    "province": (labels.province, "string", [
        ("广东", "广东省"), ("湖南省", "湖南省"), ("深圳", "广东省"), ("深圳市", "深圳市"), ("北京朝阳区", "北京市"),
        ("上海北京", "北京市"), ("上海", "上海市"), ("重庆天津", "天津市"), ("重庆", "重庆市"), ("内蒙古", "内蒙古自治区"),
        ("新疆", "新疆维吾尔自治区"), ("广西省", "广西壮族自治区"), ("宁夏", "宁夏回族自治区"), ("西藏", "西藏自治区"),
        ("广东 ", "广东 省"), ("其他", "其他省"), ("Guangdong", "Guangdong省"), ("", "其他"), (" \t", "其他"),
        (None, "其他"),
    ]),
    "org_type": (labels.org_type, "string", [
        ("1", "集团"), ("2", "分公司"), ("3", "项目"), ("01", "其他"), (" 1", "其他"), ("4", "其他"), ("", "其他"),
        (None, "其他"),
    ]),
}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_label_rule(spark, rule):
    fn, kind, cases = CASES[rule]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], f"i int, v {kind}")
    got = {r.i: r.label for r in df.select("i", fn("v").alias("label")).collect()}
    for i, (value, want) in enumerate(cases):
        assert got[i] == want, f"{rule}({value!r}) gave {got[i]!r}, expected {want!r}"


def test_amounts_are_exact_decimals(spark):
    cases = [("12.50", "12.5000000000"), ("12.5", "12.5000000000"), (" 40.00 ", "40.0000000000"), ("-3", "-3.0000000000"),
             ("n/a", None), ("免费", None), ("", None), (None, None), ("1e3", None), (".5", "0.5000000000")]
    df = spark.createDataFrame(list(enumerate(c for c, _ in cases)), "i int, v string")
    got = {r.i: r.a for r in df.select("i", decimal_amount("v").alias("a")).collect()}
    for i, (value, want) in enumerate(cases):
        assert (None if got[i] is None else str(got[i])) == want, value


def test_hour_token_and_lenient_code(spark):
    from courtflow.functions.text import hour_token, lenient_code

    cases = [("2024-01-14 09:30:00", 9, None), ("x 23", 23, None), ("2024-01-14", None, None),
             ("3.7", None, 3), ("01", None, 1), (" 2", 2, None), (None, None, None)]
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(cases)], "i int, v string")
    got = {r.i: (r.h, r.c) for r in df.select("i", hour_token("v").alias("h"), lenient_code("v").alias("c")).collect()}
    for i, (value, hour, code) in enumerate(cases):
        assert got[i] == (hour, code), value
