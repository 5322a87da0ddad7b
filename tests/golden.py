"""A small hand-made news world: a dictionary and two portions of raw items.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib

from newsmart import schemas

DICTIONARY = [
    ("sport", "sport"),
    ("football", "sport"),
    ("business", "economy"),
    ("наука", "science"),
    ("weather", ""),
    ("Travel", "travel"),
]

PORTION_0 = [
    (["Football"], "Cup final", "https://a.example/1", "2024-01-01T10:00:00Z"),
    (["Local", "BUSINESS", "Sport"], "Rates up", "https://b.example/2", "2024-01-01T11:00:00Z"),
    (["Sport", "Business"], "Marathon", "https://b.example/3", "2024-01-01T23:59:59Z"),
    (["Weather", "Storms"], "Gale warning", "https://a.example/4", "2024-01-02T08:00:00Z"),
    ([], "No tags", "https://a.example/5", "2024-01-02T09:00:00Z"),
]

PORTION_1 = [
    (["Business"], "Cup final", "https://a.example/1", "2024-01-03T10:00:00Z"),
    (["Sport"], "Relay", "https://a.example/7", "2024-01-04T00:00:00Z"),
    (["НАУКА"], "Новый спутник", "https://www.a.example:8443/8?x=1", "2024-01-03T12:00:00Z"),
    (["Business"], "Merger", "https://b.example/9", "2024-01-04T15:00:00Z"),
    (["Travel"], "Night train", "https://b.example/10", "2024-01-04T16:00:00Z"),
    (["Sport"], "Coach's plan", "https://b.example/11", "2024-01-05T00:10:00Z"),
]

AS_OF = "2024-01-05T00:30:00Z"


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def mapping_df(spark, pairs=DICTIONARY):
    return spark.createDataFrame([(md5(t), t, c) for t, c in pairs], schemas.CATEGORY_MAPPING)


def raw_df(spark):
    rows = [(0, *r) for r in PORTION_0] + [(1, *r) for r in PORTION_1]
    return spark.createDataFrame(rows, schemas.RAW_NEWS)
