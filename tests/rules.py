"""Plain-Python statements of the load rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import email.utils
import hashlib
import json
import re

UNKNOWN = "_unknown_category_"
HOST = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
RFC = re.compile(r"^(?:[A-Za-z]{3},\s*)?\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}(?::\d{2})? (?:[+-]\d{4}|GMT|UT|[ECMP][SD]T)$")


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def host(url):
    if url is None:
        return None
    m = HOST.match(url)
    return (m.group(1) or None) if m else None


def parse_ts(text):
    if text is None:
        return None
    if ISO.match(text):
        try:
            return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
        except ValueError:
            return None
    if RFC.match(text):
        try:
            return email.utils.parsedate_to_datetime(text).astimezone(dt.timezone.utc)
        except (ValueError, TypeError):
            return None
    return None


def active(category) -> bool:
    return category is not None and any(ord(c) > 0x20 for c in category)


def dictionary(mapping_rows):
    out = {}
    for raw, cat in mapping_rows:
        if active(cat):
            out[raw] = min(cat, out.get(raw, cat))
    return out


def categorize(tags, lookup) -> str:
    for t in tags if tags is not None else []:
        if t is not None and t.lower() in lookup:
            return lookup[t.lower()]
    return UNKNOWN


def reason(title, url):
    if title is None:
        return "null_title"
    if url is None:
        return "null_url"
    if len(title) > 500:
        return "title_too_long"
    if len(url) > 500:
        return "url_too_long"
    return None


def tags_json(tags) -> str:
    return json.dumps(list(tags) if tags is not None else [], ensure_ascii=False, separators=(",", ":"))


def decode_tags(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    if isinstance(value, list) and all(isinstance(v, str) or v is None for v in value):
        return value
    return None


def first_key(row) -> tuple:
    """Order of copies of one key: portion, time (nulls last), tag JSON, title."""
    portion, ts, tj, title = row
    return (portion, ts is None, ts or dt.datetime.min.replace(tzinfo=dt.timezone.utc), tj, title)
