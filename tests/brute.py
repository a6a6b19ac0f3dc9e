"""Plain-Python statements of the cleaning rules, used as test oracles.

They read every record with ``json`` and apply Python's ``re`` one value at a
time -- slow, but independent of the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]
_M = "(?:" + "|".join(MONTHS) + ")"
WORD = r"\$\s*[0-9]+\.?[0-9]*\s*[mb]illi?on"
GROUP = r"\$\s*[0-9]{1,3}(?:[,.][0-9]{3})+(?!\s[mb]illion)"
RANGE = r"\$.*[-—–](?![a-z])"
CITE = r"\[[0-9]+\]\s*"
DATES = (rf"({_M}\s[123][0-9],\s[0-9]{{4}})|([0-9]{{4}}.[01][0-9].[123][0-9])"
         rf"|({_M}\s[0-9]{{4}})|([0-9]{{4}})")
DURATION = r"([0-9]+)\s*ho?u?r?s?\s*([0-9]*)|([0-9]+)\s*m"

ALT_KEYS = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
            "Hepburn", "Japanese", "Literally", "Mandarin", "McCune-Reischauer",
            "Original title", "Polish", "Revised Romanization", "Romanized", "Russian",
            "Simplified", "Traditional", "Yiddish"]
RELEASE_KEYS = ["Released", "Release Date", "Original release", "Release date"]
RUNNING_KEYS = ["Length", "Running time"]


def records(data_dir: str) -> list[tuple[int, dict]]:
    """(pos, object) for every record that is a JSON object."""
    rows = duckdb.sql(f"SELECT pos, record FROM '{data_dir}/wiki_records.parquet'").fetchall()
    out = []
    for pos, rec in rows:
        try:
            obj = json.loads(rec)
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            out.append((pos, obj))
    return out


def flatten(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return " ".join(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def first_present(obj: dict, keys: list[str]):
    for k in keys:
        if k in obj:
            return obj[k]
    return None


def collapse(text: str) -> str:
    return re.sub(RANGE, "$", text)


def budget_clean(text: str) -> str:
    return re.sub(CITE, "", collapse(text))


SCALES = {"m": 10 ** 6, "b": 10 ** 9}


def parse_money(text: str):
    """The first amount: a number, times a million or billion if that follows."""
    found = re.search(f"{WORD}|{GROUP}", text, flags=re.IGNORECASE)
    if found is None:
        return None
    amount, scale = re.fullmatch(r"\$\s*([0-9.,]+)\s*([a-z]?).*", found[0].lower()).groups()
    digits = amount.replace(",", "")
    return None if digits.count(".") > 1 else float(digits) * SCALES.get(scale, 1)


def parse_date(text: str):
    m = re.search(DATES, text)
    if not m:
        return None
    one, two, three, four = m.groups()
    try:
        if one:
            mm = re.match(_M + r"\s([0-9]{2}),\s([0-9]{4})", one)
            day, year = int(mm.group(1)), int(mm.group(2))
            month = MONTHS.index(re.match(_M, one).group(0)) + 1
            return dt.date(year, month, day)
        if two:
            return dt.date(int(two[:4]), int(two[5:7]), int(two[8:10]))
        if three:
            return dt.date(int(re.search("[0-9]{4}", three).group(0)),
                           MONTHS.index(re.match(_M, three).group(0)) + 1, 1)
        return dt.date(int(four), 1, 1)
    except ValueError:
        return None


def parse_minutes(text: str):
    m = re.search(DURATION, text)
    if not m:
        return None
    h, extra, n = m.groups()
    if h is not None:
        return int(h) * 60 + (int(extra) if extra else 0)
    return int(n)


def is_film(obj: dict) -> bool:
    return (("Director" in obj or "Directed by" in obj) and "imdb_link" in obj
            and "No. of episodes" not in obj)


def imdb_id(obj: dict):
    link = obj.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt[0-9]{7}", link)
    return m.group(0) if m else None


def kept_films(data_dir: str) -> list[tuple[int, dict]]:
    """First film record per id in file order (null ids one group)."""
    seen, out = set(), []
    for pos, obj in sorted(((p, o) for p, o in records(data_dir) if is_film(o)),
                           key=lambda x: x[0]):
        key = imdb_id(obj)
        if key in seen:
            continue
        seen.add(key)
        out.append((pos, obj))
    return out
