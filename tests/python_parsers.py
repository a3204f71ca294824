"""Independent pure-Python versions of the date and label parsers, used by the tests."""

from __future__ import annotations

import datetime as dt
import re

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
        "november", "december"]


def real_date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def strict(text):
    if text is None:
        return None
    for pattern, order in ((r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
                           (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd")):
        m = re.fullmatch(pattern, text, flags=re.ASCII)
        if m:
            a, b, c = (int(x) for x in m.groups())
            return real_date(c, b, a) if order == "dmy" else real_date(a, b, c)
    return None


def clean(text):
    if text is None or text in ("", "nan"):
        return None
    return text.strip()


def yy(v):
    return 2000 + v if v < 69 else 1900 + v


def month_of(name, full):
    names = FULL if full else MONTHS
    return names.index(name.lower()) + 1 if name.lower() in names else None


def lenient(text):
    t = clean(text)
    if t is None:
        return None
    s = strict(t)
    if s is not None:
        return s
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t, flags=re.ASCII)
    if m and real_date(int(m[3]), int(m[1]), int(m[2])):
        return real_date(int(m[3]), int(m[1]), int(m[2]))
    m = re.fullmatch(r"([A-Za-z]{3})-(\d{2})", t)
    if m and month_of(m[1], False):
        return dt.date(yy(int(m[2])), month_of(m[1], False), 1)
    m = re.fullmatch(r"([A-Za-z]+)-(\d{2})", t)
    if m and month_of(m[1], True):
        return dt.date(yy(int(m[2])), month_of(m[1], True), 1)
    m = re.fullmatch(r"([A-Za-z]{3}) (\d{4})", t)
    if m and month_of(m[1], False):
        return dt.date(int(m[2]), month_of(m[1], False), 1)
    m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", t)
    if m and month_of(m[2], False):
        return real_date(int(m[3]), month_of(m[2], False), int(m[1]))
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2})(:(\d{2})(\.\d{1,9})?)?", t)
    if m and int(m[4]) < 24 and int(m[5]) < 60 and (m[7] is None or int(m[7]) < 60):
        return real_date(int(m[1]), int(m[2]), int(m[3]))
    return None


def calendar_label(label):
    if label is None:
        return None
    t = label.strip()
    for pattern, kind in ((r"([A-Za-z]{3})-(\d{2})", "mon_yy"), (r"([A-Za-z]+)-(\d{2})", "month_yy"),
                          (r"([A-Za-z]{3}) (\d{4})", "mon_yyyy"), (r"(\d{4})-(\d{2})", "yyyy_mm"),
                          (r"(\d{2})/(\d{4})", "mm_yyyy")):
        m = re.fullmatch(pattern, t, flags=re.ASCII)
        if not m:
            continue
        if kind == "mon_yy" and month_of(m[1], False):
            return yy(int(m[2])), month_of(m[1], False)
        if kind == "month_yy" and month_of(m[1], True):
            return yy(int(m[2])), month_of(m[1], True)
        if kind == "mon_yyyy" and month_of(m[1], False):
            return int(m[2]), month_of(m[1], False)
        if kind == "yyyy_mm" and 1 <= int(m[2]) <= 12:
            return int(m[1]), int(m[2])
        if kind == "mm_yyyy" and 1 <= int(m[1]) <= 12:
            return int(m[2]), int(m[1])
    return None


def first_number(label):
    m = re.search(r"[0-9]+", label or "")
    return int(m.group(0)) if m else None
