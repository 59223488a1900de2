"""Small synthetic e-commerce dataset covering the edge cases that the jobs must handle.

Includes malformed text, missing values, IDs wider than 32 bits, duplicate and all-zero vectors, a heavily skewed
user and product, a large group of exact duplicates, and long paths in the review graph.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources.tables import TABLES, table_path

USER_IDS = [
    7,
    -(2**63),
    2**63 - 1,
    2**53 + 1,
    2**53 + 2,
    2**32 + 7,
    -5,
    0,
    *range(100, 140),
]
PRODUCT_IDS = [3, 2**63 - 1, -(2**40), 2**32 + 3, 0, 7, *range(200, 230)]
RAW_USER_IDS = [
    "guest",
    "",
    " ",
    "U1",
    "u1",
    "U1 ",
    "U10",
    "U2",
    "é",
    "é",
    "～",
    "🌡",
    "L" * 900,
    "P1",
]
RAW_USER_IDS += [f"R{i}" for i in range(30)]
RAW_PRODUCT_IDS = [
    "P1",
    "",
    "0012",
    "12",
    "p1",
    'a,"b"',
    "🌡",
    "～",
    *(f"X{i}" for i in range(25)),
]
BASE_TIMESTAMP = datetime(2025, 7, 1)

MALFORMED_JSON_LINES = [
    "",
    " \t",
    "null",
    "5",
    '"text"',
    "[]",
    "{",
    "{}{}",
    '{"user_id": 7} and more',
    "{'user_id': 7}",
]
EDGE_CASE_REVIEW_LINES = [
    "{}",
    '[{"reviewerID": "U1", "asin": "P1", "overall": 2}]',
    '{"reviewerID": "U1", "asin": "P1", "overall": 1.25',
    '{"reviewerID": "U1", "asin": "P1", "overall": 1.75},',
    '{"reviewerid": "U1", "ASIN": "P1", "overall": 1}',
    ' {"style": {"asin": "x"}, "asin": "\\u00e9\\n", "reviewerID": "\\ud83c\\udf21", "overall": 25e-1, "vote": "1,0"} ',
]
EDGE_CASE_EXPORT_LINES = [
    '{"user_id": "101", "recommendations": []}',
    '{"user_id": 101.0, "recommendations": []}',
    '{"user_id": true, "recommendations": []}',
    '{"user_id": 101}',
    '{"user_id": 101, "recommendations": null}',
    '{"user_id": 101, "recommendations": "[]"}',
    '{"user_id": 101, "recommendations": {"product_id": 1, "score": 2}}',
    '{"user_id": 101, "recommendations": [null]}',
    '{"user_id": 101, "recommendations": [3]}',
    '{"user_id": 101, "recommendations": [{"product_id": 1.5, "score": 2}]}',
    '{"user_id": 101, "recommendations": [{"product_id": 1, "score": "2.5"}]}',
    '{"recommendations": [{"why": [1], "score": 2, "product_id": 1}], "_id": {"a": "]"}, "user_id": 999}',
]
CSV_HEADERS = {
    "plain.csv": "user_id,product_id,rating",
    "shuffled.csv": 'rating,\tuser_id ,note,"product_id",',
    "wrong_case.csv": "User_ID,product_id,rating",
    "short.csv": "product_id",
    "blank_header.csv": " ",
}
EDGE_CASE_CSV_IDS = ["007", "+7", "-7", " 7 ", '"7"', "7.0", "id7", "", '""', " "]
EDGE_CASE_CSV_IDS += ["2147483647", "2147483648", "-2147483648", "٧"]
EDGE_CASE_CSV_RATINGS = [
    "4.0e0",
    ".5",
    "5.",
    " 3 ",
    '"2.5"',
    "NaN",
    "Infinity",
    "1e39",
    "4f",
    "0x1p2",
    '"4,5"',
    "",
    "n/a",
]


def make_rows(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _RowGenerator(random.Random(seed))
    return {name: getattr(generator, name)() for name in TABLES}


def write_table(rows: list[tuple], name: str, path: Path | str) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(
    tables: dict[str, list[tuple]], output_dir: Path, n_files: int = 2
) -> str:
    """Write each table as a directory of Parquet part files."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(output_dir), name))
        table_dir.mkdir(parents=True)
        for part in range(n_files):
            write_table(rows[part::n_files], name, table_dir / f"part-{part}.parquet")
    return str(output_dir)


class _RowGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def skewed(self, values: list):
        return values[0] if self.rng.random() < 1 / 3 else self.rng.choice(values)

    def mostly(self, default, *edge_cases):
        return (
            default
            if self.rng.random() < 0.92
            else self.rng.choice(edge_cases or [None])
        )

    def moment(self) -> datetime:
        # Use 12-hour steps so that timestamps often tie or fall exactly a day or a week apart.
        return BASE_TIMESTAMP + timedelta(
            hours=12 * self.rng.randint(-30, 30),
            microseconds=self.rng.choice([0, 0, 1, -1]),
        )

    def stars(self) -> float:
        return float(self.rng.randint(1, 5))

    def reviews(self) -> list[tuple]:
        triples = [
            (
                self.mostly(self.skewed(RAW_USER_IDS)),
                self.mostly(self.skewed(RAW_PRODUCT_IDS)),
                self.mostly(self.stars(), None, math.nan, 4.5, -1.0, 0.0, 10.0),
            )
            for _ in range(520)
        ]
        triples += [("guest", "P1", 5.0)] * 250
        triples += [
            (f"chain{edge // 2:02d}", f"link{(edge + 1) // 2:02d}", 3.0)
            for edge in range(60)
        ]
        # Cascading removal: each pass of the activity filters prunes one level of this chain, from its low-degree end.
        for level in range(5):
            triples += [
                (f"climber{level}", f"rung{level}", rating) for rating in (1.0, 2.0)
            ]
            triples += [
                (f"climber{level}", f"rung{level + 1}" if level < 4 else "P1", rating)
                for rating in (1.0, 2.0, 3.0)
            ]
        triples += [("alone", "alone", 1.0)]
        self.rng.shuffle(triples)
        return [
            (
                *row,
                self.mostly(True, None, False),
                "s",
                None,
                self.mostly(self.moment()),
                self.moment(),
            )
            for row in triples
        ]

    def review_lines(self) -> list[tuple]:
        lines = [
            json.dumps(
                {
                    "overall": self.mostly(
                        self.stars(), None, 4, "4.0", "3", "five", True, [4]
                    ),
                    "reviewerID": self.mostly(
                        self.skewed([*RAW_USER_IDS, "A-new", "z-new"])
                    ),
                    "asin": self.mostly(self.skewed([*RAW_PRODUCT_IDS, "00-new"])),
                    "verified": self.mostly(False),
                },
                ensure_ascii=i % 2 == 0,
            )
            for i in range(420)
        ]
        lines += MALFORMED_JSON_LINES + EDGE_CASE_REVIEW_LINES + lines[:30]
        return self.numbered(
            [(f"delivery-{i % 3}.jsonl", line) for i, line in enumerate(lines)]
        )

    def rating_lines(self) -> list[tuple]:
        lines = [("header_only.csv", "user_id,product_id,rating"), *CSV_HEADERS.items()]
        for _ in range(700):
            user, product = (
                self.mostly(str(self.skewed(list(range(7, 30)))), *EDGE_CASE_CSV_IDS)
                for _ in range(2)
            )
            rating = self.mostly(str(self.stars()), *EDGE_CASE_CSV_RATINGS)
            file_name = self.rng.choice(
                ["plain.csv", "plain.csv", "shuffled.csv", *CSV_HEADERS]
            )
            note = self.mostly("", '"a, ""b"", c"', '"' + 'long, "" ' * 3000 + '"')
            line = ",".join(
                [rating, user, note, product]
                if file_name == "shuffled.csv"
                else [user, product, rating]
            )
            lines.append(
                (
                    file_name,
                    self.mostly(
                        line,
                        "",
                        "  ",
                        ",,",
                        user,
                        f"{line},extra",
                        CSV_HEADERS[file_name],
                    ),
                )
            )
        lines += [("plain.csv", f"{raw_id},{raw_id},3") for raw_id in EDGE_CASE_CSV_IDS]
        return self.numbered(
            lines
            + [
                ("plain.csv", f"1,2,{raw_rating}")
                for raw_rating in EDGE_CASE_CSV_RATINGS
            ]
        )

    def interactions(self) -> list[tuple]:
        rows = [
            (
                self.mostly(self.skewed(USER_IDS)),
                self.mostly(self.skewed(PRODUCT_IDS)),
                self.mostly(
                    self.stars(), None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.5
                ),
                self.mostly(self.moment()),
            )
            for _ in range(650)
        ]
        rows += [
            (USER_IDS[0], product, self.stars(), BASE_TIMESTAMP)
            for product in PRODUCT_IDS
        ]
        rows += [(USER_IDS[1], PRODUCT_IDS[0], 4.0, BASE_TIMESTAMP)] * 300
        # Cold-start cases: a user and product both missing from the model, and a known user who rated only an unknown product.
        rows += [(5000, 6000, 3.0, None), (5001, 6001, 2.0, BASE_TIMESTAMP)]
        self.rng.shuffle(rows)
        return rows

    def rating_feed(self) -> list[tuple]:
        return [(*row, self.rng.choice([1, 2, 5])) for row in self.interactions()]

    def vectors(self, ids: list[int]) -> list[tuple]:
        features = [[self.rng.randint(0, 20) / 16 for _ in range(10)] for _ in ids]
        features[3] = features[9] = [0.0] * 10
        for duplicate_index in range(2, len(ids), 3):
            features[duplicate_index] = features[1]
        return list(zip(ids, features))

    def user_factors(self) -> list[tuple]:
        return self.vectors([*USER_IDS[:-6], 5001, 9000])

    def item_factors(self) -> list[tuple]:
        return self.vectors([*PRODUCT_IDS[:-4], 9000, 9001])

    def entries(self, allow_invalid: bool) -> list:
        scores = [
            self.rng.randint(4, 20) / 4
            for _ in range(self.rng.choice([0, 1, 5, 5, 5, 9]))
        ]
        entries = [
            {"product_id": self.skewed(PRODUCT_IDS), "score": s}
            for s in self.mostly(sorted(scores)[::-1], scores)
        ]
        if allow_invalid and entries and self.rng.random() < 0.3:
            invalid_entries = [None, {"product_id": None, "score": 1.0}]
            invalid_entries += [
                {"product_id": 777, "score": score}
                for score in (None, math.nan, math.inf)
            ]
            entries[self.rng.randrange(len(entries))] = self.rng.choice(invalid_entries)
        return entries

    def stored_docs(self) -> list[tuple]:
        users = [self.mostly(self.skewed(USER_IDS)) for _ in range(110)]
        rows = [
            (
                f"s{i}",
                user,
                self.mostly(self.entries(user is None or user > 7)),
                self.mostly(date(2025, 7, 1)),
            )
            for i, user in enumerate(users)
        ]
        entries = [{"product_id": 3, "score": 2.0}, {"product_id": 7, "score": 1.0}]
        return [
            *rows,
            ("a", 7, entries, date(2025, 7, 1)),
            ("b", 800, entries, None),
            ("c", 801, entries, None),
        ]

    def export_lines(self) -> list[tuple]:
        documents = [
            {"user_id": self.skewed(USER_IDS), "recommendations": self.entries(False)}
            for _ in range(70)
        ]
        entries = [{"product_id": 3, "score": 5}, {"product_id": 7, "score": 4}]
        documents += [
            {"user_id": 800, "recommendations": entries},
            {"user_id": 801, "recommendations": entries[::-1]},
        ]
        lines = [json.dumps(document) for document in documents]
        return self.numbered(
            [
                (None, line)
                for line in lines
                + lines[:5]
                + MALFORMED_JSON_LINES
                + EDGE_CASE_EXPORT_LINES
            ]
        )

    def lookups(self) -> list[tuple]:
        rows = [
            (
                2**40 + n,
                self.mostly(self.skewed(USER_IDS), None, 4242, 9000),
                self.moment(),
            )
            for n in range(160)
        ]
        rows += (
            [(i, None, BASE_TIMESTAMP) for i in range(50)] + rows[:1] * 80 + rows[:20]
        )
        self.rng.shuffle(rows)
        return rows

    def numbered(self, lines: list[tuple]) -> list[tuple]:
        """Assign increasing, non-contiguous line numbers starting below zero, then shuffle the rows."""
        rows = [(7 * i - 100, *line) for i, line in enumerate(lines)]
        self.rng.shuffle(rows)
        return rows
