"""Small tables of edge-case test data. All content, including the malformed text, is synthetic.

A third of each table shares one key or duplicates one row, and the tables span several row groups.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tabcluster.food import CORE_NUTRIENTS, PANEL_WIDTH, PRODUCT_COLUMNS, TABLE_SCHEMAS

HEADER = "\t".join(PRODUCT_COLUMNS)

_EDGE_CASE_NUMBERS = [
    None,
    "NaN",
    " nan\t",
    "inf",
    "-Infinity",
    "1e40",
    "1,5",
    "<0.5",
    "",
    " ",
    "+3",
    ".5",
    "7.",
    "007",
    " 2.5 ",
    "\t4\n",
    "-0",
    "-2",
    "1E-2",
    "16777217",
    "\u0661\u0662",
    "5\xa0",
    "12 g",
]
_BROAD_GROUPS = [
    "Dairy",
    "dairy",
    "Drinks",
    "Sweets",
    "unknown",
    "NaN",
    "\U0001f36b bars",
    "\uff21 list",
]
_NARROW_GROUPS = [
    "a.b",
    "a`b",
    "a,b",
    "a b ",
    "it's",
    "back\\slash",
    "${home}",
    "Pur\xe9e",
    "Pure\u0301e",
    "",
]
_NAMES = [
    'say "hi"',
    "tab\there",
    "",
    None,
    "plain",
    "\U0001f600",
    "\uffee",
    "comma, and more",
]
_BODIES = [
    None,
    "",
    "\n",
    "a b  a\n\nB a,\tb \n",
    " x\r\ny\r",
    "a\r\r",
    "no\xa0break a\u2028b",
    "\r\n\r\nend",
]
_BODIES += ["\ufeffa"] * 3
_START_TIME = datetime(2025, 3, 1)


def make_product_rows(count: int, seed: int) -> list[dict]:
    """Generate raw products. ``fiber_100g`` is exactly half null; ``scans_n`` is sparse only if "NaN" counts as missing."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        cluster_id = rng.randrange(4)
        row = dict.fromkeys(PRODUCT_COLUMNS) | {
            "code": rng.choice(
                [None, "0000", "0000", "0000", f"0{index % 40}", *[str(index % 90)] * 4]
            ),
            "creator": rng.choice(
                ["bulk", "bulk", "Bulk", None, f"user{index % 9}", f"user{index}"]
            ),
            "product_name": rng.choice(_NAMES),
            "last_modified_t": rng.choice(
                [None, "soon", " 7", "7\n", "9" * 19, "007", *map(str, range(5, 12))]
            ),
            "pnns_groups_1": rng.choice(
                [_BROAD_GROUPS[cluster_id]] * 20 + _BROAD_GROUPS + [None]
            ),
            "pnns_groups_2": rng.choice(_NARROW_GROUPS * 3 + [None, f"new {seed}"]),
            "ecoscore_grade": rng.choice("aab"),
            "basis_g": "0.1",
            "scans_n": ["NaN", None, "3"][index % 3],
        }
        for position, name in enumerate(CORE_NUTRIENTS):
            valid_value = f"{rng.gauss(10 * ((cluster_id + position) % 4), 2):.2f}"
            row[name] = (
                rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.06 else valid_value
            )
        rows.append(
            dict(
                rows[0] if index % 3 == 2 else row,
                fiber_100g=str(cluster_id) if index % 2 else None,
            )
        )
    return rows


def format_export_line(row: dict) -> str:
    """Format a product as a TSV export line."""
    values = [(row[name] or "").replace("\n", "") for name in PRODUCT_COLUMNS]
    return "\t".join(f'"{value}"' if "\t" in value else value for value in values)


def write_export(path: Path, rows: list[dict]) -> None:
    """Write products to a TSV export file."""
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([HEADER, *map(format_export_line, rows)]), encoding="utf-8"
    )


def _make_export_lines() -> list[dict]:
    valid = [format_export_line(row) for row in make_product_rows(120, seed=3)]
    malformed = [
        "",
        " \t ",
        HEADER,
        "short\tline",
        f"{valid[0]}\tone\tmore",
        '5\t"open\tz ',
        '""\t" x "\tq"q',
        "#1\ta\\",
    ]
    files = {
        "a.tsv": valid[:80] + malformed,
        "only header.tsv": [],
        "b+c 100%.tsv": valid[70:],
    }
    files |= {
        "_b.tsv": valid[:2],
        ".c.tsv": ["\x1a", "\t".join(["7"] * 21_001)],
        f"{'\xe9' * 125}.tsv": valid[:1],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def _make_updates() -> list[dict]:
    rows = [
        {
            "update_id": index - 5,
            "received_at": _START_TIME + timedelta(hours=index),
            **row,
        }
        for index, row in enumerate(make_product_rows(90, seed=2))
    ]
    return rows + rows[::4]


def _make_panels(rng: random.Random, centres: list[list[float]]) -> list[dict]:
    padding = [0.5] * (PANEL_WIDTH - 1)
    invalid = [
        None,
        [],
        padding,
        [*padding, 1, 1],
        [*padding, None],
        [float("nan"), *padding],
        [*padding, float("-inf")],
    ]
    edge_cases = (
        [[0.0] * PANEL_WIDTH] * 110
        + [[-0.0] * PANEL_WIDTH] * 10
        + [[*padding, 0.25]] * 4
        + [[9.0] * PANEL_WIDTH]
    )
    clustered = [
        [rng.gauss(value, 0.05) for value in rng.choice(centres)] for _ in range(230)
    ]
    readings = invalid + edge_cases + clustered
    rng.shuffle(readings)
    return [
        {
            "panel_id": (index - 20) * 10**10,
            "code": rng.choice([None, "0000", "0000", "000", str(index % 100)]),
            "food_group": (
                "zeros"
                if values and not any(values) and index % 2
                else rng.choice(["a", "A", "b", None])
            ),
            "measured_at": rng.choice(
                [
                    None,
                    *(
                        _START_TIME + timedelta(hours=index - lag)
                        for lag in (0, 24, 25, 300)
                    ),
                ]
            ),
            "received_at": _START_TIME + timedelta(hours=index),
            "readings": values,
        }
        for index, values in enumerate(readings)
    ]


def _make_centres(rng: random.Random, true_centres: list[list[float]]) -> list[dict]:
    """Generate initial centre sets. Larger sets include a centre near only an outlier, a duplicate and a distant centre."""
    candidates = [
        *true_centres[:3],
        [8.0] * PANEL_WIDTH,
        true_centres[0],
        [-50.0] * PANEL_WIDTH,
    ]
    candidates += [[rng.random() for _ in range(PANEL_WIDTH)] for _ in range(3)]
    return [
        {"centre_id": 100 * k - index, "set_name": f"k{k}", "centre": candidates[index]}
        for k in range(2, 10)
        for index in range(k)
    ]


_REQUESTS = [
    (None, None, None),
    ("Test", "03", "-999999999999999999"),
    ("test", "1", "1"),
    ("select", "999999999", None),
    ("a b", "x", "x"),
    ("name\n", "2", "1"),
    ("", "2", "1"),
    ("ok", "1234567890", "1"),
    ("ok", "\u0663", "1"),
    ("ok", "2", "+1"),
    ("ok", "2", "1" * 19),
    ("n" * 300, None, None),
]


def write_tables(folder: Path, empty: bool = False) -> str:
    """Write all tables as Parquet. If ``empty`` is set, only ``start_centres`` has rows."""
    rng = random.Random(0)
    centres = [[rng.random() for _ in range(PANEL_WIDTH)] for _ in range(4)]
    bodies = [
        *_BODIES * 4,
        *(
            " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(300))
            for _ in range(30)
        ),
    ]
    tables = {
        "food_products": make_product_rows(240, seed=1),
        "product_updates": _make_updates(),
        "export_lines": _make_export_lines(),
        "nutrient_panels": _make_panels(rng, centres),
        "label_texts": [
            {
                "text_id": index,
                "panel_id": rng.choice([None, 7, 0, 0, 0, *[index * 10**10] * 2]),
                "body": body,
            }
            for index, body in enumerate(bodies)
        ],
        "documents": [
            {"doc_id": index, "text": body} for index, body in enumerate(bodies)
        ],
        "start_centres": _make_centres(rng, centres),
        "experiment_requests": [
            {"request_id": index, "experiment_name": name, "k": k, "random_state": seed}
            for index, (name, k, seed) in enumerate(_REQUESTS)
        ],
    }
    blends = _make_panels(
        random.Random(1),
        [[(a + b) / 2 for a, b in zip(centres[0], centre)] for centre in centres],
    )
    tables["blend_panels"] = [
        {"panel_id": row["panel_id"], "readings": row["readings"]} for row in blends
    ]
    for name, rows in tables.items():
        output_rows = (
            [] if empty and name != "start_centres" else rng.sample(rows, len(rows))
        )
        table = pa.Table.from_pylist(
            output_rows, to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS[name]))
        )
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=50)
    return str(folder)
