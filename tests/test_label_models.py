"""Label rules on seeded random text against plain-Python models of the same rules."""

from __future__ import annotations

import random
import re

from courtflow.functions import labels
from courtflow.functions.text import day_part

OTHER = "其他"
PIECES = ["0", "1", "2", "3", "7", "8", "9", "12", "23", "24", "01", "+", "-", " ", "  ", "\t", "\n", ":", ".",
          "小时", "天", "分钟", "T", "x", "2024-01-14", "D", "F", "d", "粤", "B", "北京", "深圳", "省", "市", "区",
          "上海", "广西", "其他", "'", "\\"]


def strict_int(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def model_day(s):
    if s is None or (s and set(s) == {" "}):
        return OTHER
    return s.split(" ")[0]


def model_hour(s):
    if s is None:
        return None
    parts = s.split(" ")
    tok = parts[1] if len(parts) > 1 else ""
    return strict_int(tok.split(":")[0])


def band(h, bands):
    for lo, hi, label in bands:
        if h is not None and lo <= h < hi:
            return label
    return OTHER


def model_stay(s):
    if s is None:
        return OTHER
    if "天" in s:
        return "24小时以上"
    if "小时" in s:
        h = strict_int(s.split("小时")[0])
        return {1: "1-2小时"}.get(h) or band(h, [(2, 4, "2-4小时"), (4, 12, "4-12小时"), (12, 24, "12-24小时")])
    return "1小时内"


def model_user(s):
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", s or "")
    if s is None or not m:
        return None
    code = strict_int(m.group(1))
    if code is None:
        return None
    return {1: "业主", 2: "家属", 3: "租客", 4: "访客", 5: "物业", 6: "快递", 7: "外卖"}.get(code, OTHER)


def model_province(s):
    if s is None or all(ord(ch) <= 0x20 for ch in s):
        return OTHER
    if s == "深圳":
        return "广东省"
    for word, label in [("北京", "北京市"), ("上海", "上海市"), ("天津", "天津市"), ("重庆", "重庆市"),
                        ("内蒙古", "内蒙古自治区"), ("新疆", "新疆维吾尔自治区"), ("广西", "广西壮族自治区"),
                        ("宁夏", "宁夏回族自治区"), ("西藏", "西藏自治区")]:
        if word in s:
            return label
    return s if s.endswith(("区", "省", "市")) else s + "省"


def model_subtype(s):
    if s is None:
        return OTHER
    if len(s) <= 7:
        return "非新能源"
    return {"D": "纯电动", "F": "混合动力"}.get(s[2], OTHER)


ENTRY = [(0, 8, "0-08点"), (8, 10, "08-10点"), (10, 12, "10-12点"), (12, 14, "12-14点"), (14, 18, "14-18点"),
         (18, 22, "18-22点"), (22, 24, "22-24点")]

MODELS = {
    "day": (day_part, model_day),
    "entry_hour_band": (labels.entry_hour_band, lambda s: band(model_hour(s), ENTRY)),
    "stay_band": (labels.stay_band, model_stay),
    "user_type": (labels.user_type, model_user),
    "province": (labels.province, model_province),
    "plate_subtype": (labels.plate_subtype, model_subtype),
}


def random_texts(n=3000, seed=20240115):
    rng = random.Random(seed)
    out = [None, "", " ", "\t"]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 6))))
    return out


def test_rules_match_models(spark):
    texts = random_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    exprs = [fn("v").alias(name) for name, (fn, _) in MODELS.items()]
    got = {r.i: r for r in df.select("i", *exprs).collect()}
    for i, t in enumerate(texts):
        for name, (_, model) in MODELS.items():
            assert got[i][name] == model(t), f"{name}({t!r}): {got[i][name]!r} != {model(t)!r}"
