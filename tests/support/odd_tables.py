"""A small edge-case dataset for tests. All data, including the corrupt records, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import pictures
from trinket.sources.tables import SCHEMAS
from trinket.vocabulary import FEATURE_DIMS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LISTED_CATEGORIES = [
    "Watches",
    "Ring",
    "Cap",
    "A/B",
    "A_B",
    "Écharpe",
    "Stole",
    "Unused",
]
ARTICLE_TYPES = LISTED_CATEGORIES[:6] + [
    "Shirts",
    "watches",
    " Ring\t",
    "Cap\N{NO-BREAK SPACE}",
    "écharpe",
    "007",
]
# The last two values sort in the opposite order by UTF-16 code unit than by code point.
ARTICLE_TYPES += ["a=b%20c*", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{HANDBAG}"]
PRODUCT_IDS = [str(number) for number in range(1, 31)]
PRODUCT_IDS += [
    "7.0",
    "007",
    " 8",
    "+9.00 ",
    "SKU-7",
    "old/5",
    str(2**63 - 1),
    str(2**63),
]
COLOURS = [f"Shade {number}" for number in range(13)] + ["NA", "", " NA", None]
SEASONS = ["Fall", "fall", "Summer", "null", None]
YEARS = [
    "2020",
    "2020.0",
    " 2021 ",
    "2020.5",
    "2147483648",
    "-1",
    "1e3",
    "2020\n",
    "2020.",
    None,
]
NAMES = [
    'say "hi"',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "cr\r",
    " outer ",
    "back\\",
    '\\"',
]
NAMES += ["#", None]

CSV_EXPORTS = [
    "",
    BOM,
    "\n\r\n",
    "id,articleType",
    "id,articleType,baseColour,season,name\n1,Watches,Black,Fall,a\n3,Ring,Red,Summer,c,EXTRA\n"
    '9,Ring,Red,Summer,c,\n4,Cap\n6,"A/B",null,,f\n8,Ring,"x ""q"" y",Fall,"multi\nline"\n',
    f'{BOM}\r\n"id",usage,"articleType",Season\r\n2,Casual,Cap,x\r\n\r\n"NA",b,Cap\r\n5,c,""\r\n',
    'articleType,id,name\nRing,11,5" band\nRing,12,"ends\\"\nRing,13,"a"b"c\n'
    'Ring,14,a\rb\n \n""\n,',
    "id,gender\n1,Men\n2\n",
    "ID,articleType\n1,Ring\n",
    "id,articleType,year,material\n+7,Ring,.5,1e3\n 8 ,Ring,7.,9223372036854775808\n9,Ring,NA,-0\n",
    f"id,articleType,name\n1,Ring,first\n1,Cap,{BOM}last\n99,Stole,\n"
    + "1,Watches,again\n" * 40,
]

_HISTORY = {"train_losses": [1, 0.5], "val_losses": [2.0], "val_accs": [50, None, 70.5]}
_VALID_HISTORY_JSON = json.dumps({**_HISTORY, "best_val_acc": 70.5}, indent=4)
HISTORIES = [
    _VALID_HISTORY_JSON,
    f" \n{_VALID_HISTORY_JSON}\n",
    '{"val_accs": [NaN, Infinity, -Infinity, 1e400, 12345678901234567890], "train_accs": null}',
    '{"val_accs": [1], "note": "NaN or INF", "more": {"val_accs": "x"}, "_end": 1}',
    '{"val_accs": [1], "Val_Accs": "x"}',
    '{"best_val_acc": 3}',
    '{"val_accs": []}',
    "",
    "null",
    "7",
    _VALID_HISTORY_JSON[:-1],
    _VALID_HISTORY_JSON[:30],
    _VALID_HISTORY_JSON + _VALID_HISTORY_JSON,
    _VALID_HISTORY_JSON + "," + _VALID_HISTORY_JSON,
    _VALID_HISTORY_JSON + " x",
    _VALID_HISTORY_JSON + "]}",
    f"[{_VALID_HISTORY_JSON}]",
    BOM + _VALID_HISTORY_JSON,
    "{'val_accs': [1]}",
    *(
        f'{{"train_losses": [1], "val_accs": {bad}}}'
        for bad in '["1"] ["NaN"] [""] "" [true] [[1]] 5 {} [1,] [+INF] [+Infinity] [01]'.split()
    ),
    *(
        f'{{"val_accs": [1], "best_val_acc": {bad}}}'
        for bad in ('"Infinity"', "[1]", "false")
    ),
]

PHOTO_SIZES = [(24, 18), (1, 1), (9, 41), (23, 17), (300, 281), (224, 224), (5, 5)]


def at(minutes: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def random_csv(rng: random.Random, most_records: int = 5) -> str:
    """Generate random CSV text with unquoted and quoted fields. Every quoted field is closed."""

    def random_field() -> str:
        quoted = "".join(
            rng.choices(['""', ",", "\n", "\r\n", "a", "\\"], k=rng.randrange(5))
        )
        unquoted = "".join(
            rng.choices(["b", '"', " ", "\rc", "\\", "é"], k=rng.randrange(4))
        )
        return rng.choice(["", f'"{quoted}"']) + rng.choice(["", unquoted.lstrip('"')])

    def random_record() -> str:
        return ",".join(random_field() for _ in range(rng.randrange(4))) + rng.choice(
            ["\n", "\r\n"]
        )

    records = "".join(random_record() for _ in range(rng.randrange(most_records + 1)))
    return rng.choice(["", "", BOM]) + records + random_field()


def build_edge_case_rows() -> dict[str, list[tuple]]:
    """Build deterministic rows for every table, keyed by table name."""
    rng = random.Random(0)
    choice = rng.choice
    styles = [
        (
            choice(PRODUCT_IDS + ["NA", None]),
            choice(["Men", "n/a", None]),
            choice(ARTICLE_TYPES + ["Watches"] * 9),
        )
        + (choice(COLOURS), choice(SEASONS), choice(YEARS), choice(NAMES))
        for _ in range(200)
    ]
    styles += [
        (product_id, None, category, *[None] * 4)
        for product_id, category in _UNMATCHED_ROWS
    ] + styles[:5] * 9
    split_rows = [
        (
            n**7 - 100,
            choice(["train", "train", "val"]),
            choice(PRODUCT_IDS),
            choice(ARTICLE_TYPES),
        )
        + (choice(COLOURS), choice(SEASONS), choice(NAMES))
        for n in range(230)
    ]
    split_rows += [
        (-200 - n, *row, None, None, None)
        for n, row in enumerate(_UNMATCHED_SPLIT_ROWS)
    ]
    image_files = _build_image_files()
    return {
        "style_files": [
            (f"exports/{n}.csv", at(n // 4), text) for n, text in enumerate(CSV_EXPORTS)
        ],
        "styles": styles,
        "accessory_types": [(name,) for name in LISTED_CATEGORIES],
        "image_files": image_files,
        "split_rows": split_rows,
        "processed_files": _build_processed_files(rng, split_rows, image_files),
        "image_features": _build_image_features(rng),
        "checkpoints": _build_checkpoints(),
        "logit_log": _build_logit_log(rng),
        "epoch_log": _build_epoch_log(rng),
        "history_files": [
            (n, at(n % 3 * 400), text) for n, text in enumerate(HISTORIES)
        ],
    }


_UNMATCHED_ROWS = [
    ("40", "N/A"),
    ("41", None),
    ("42", "Stole"),
    ("43", "Ring"),
    ("44", "Ring"),
]
_UNMATCHED_SPLIT_ROWS = [
    ("val", "50", "Only in val"),
    ("train", "51", "Only in train"),
    ("train", "9", "Very long " * 40),
    ("train", "9", "With\0NUL"),
    ("train", "43", "Ring"),
    ("val", "44", "Ring"),
    ("val", "44", "Ring"),
]


def write(data_dir, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def build_photo_pixels() -> dict[bytes, np.ndarray]:
    """Map the encoded bytes of each valid test image to its pixel array."""
    all_pixels = [
        pictures.random_pixels(*size, seed) for seed, size in enumerate(PHOTO_SIZES)
    ]
    return {pictures.encode_png(pixels): pixels for pixels in all_pixels}


def _build_file_row(path: str, content: bytes) -> tuple:
    return path, at(len(path) + len(content)), len(content), content


def _build_image_files() -> list[tuple]:
    valid_images = list(build_photo_pixels())
    contents = valid_images + [
        b"",
        b"<html>",
        valid_images[0][:-1],
        valid_images[0][:60],
    ]
    paths = [
        f"images/{product_id}.jpg"
        for product_id in PRODUCT_IDS[3:] + ["40", "NA", "60", "", "._1"]
    ]
    paths += [
        "images/1.JPG",
        "images/2.jpg.tmp",
        "images/old/6.jpg",
        "images/old",
        "top.jpg",
    ]
    paths += ["docs/images/3.jpg", "images/3.jpg\n"]
    return [
        _build_file_row(path, contents[n % len(contents)])
        for n, path in enumerate(paths)
    ]


def _build_processed_files(rng, split_rows, image_files) -> list[tuple]:
    raw_by_path = {row[0]: row[3] for row in image_files}
    small_files = [content for content in raw_by_path.values() if len(content) < 5000]
    files = {
        path: small_files[0]
        for path in ("train/1.jpg", "val/Ring/x/2.jpg", "val/Ring/.jpg")
    }
    files |= {
        path: small_files[0]
        for path in ("val/Ring/3.JPG", "test/Ring/4.jpg", "val//5.jpg")
    }
    for _, _, product_id, category, *_ in split_rows:
        for split in rng.choice([["train"], ["val"], ["train", "val"], []]):
            raw = raw_by_path.get(f"images/{product_id}.jpg", b"")
            path = f"{split}/{category.replace('/', '_')}/{product_id}.jpg"
            files[path] = (
                raw
                if len(raw) < 5000 and rng.random() < 0.7
                else rng.choice(small_files)
            )
    return [_build_file_row(*entry) for entry in files.items()]


def _build_image_features(rng) -> list[tuple]:
    rows = []
    for product_id in PRODUCT_IDS[2:]:
        for backbone, dim in FEATURE_DIMS.items():
            for minute in rng.sample(range(500), rng.randrange(4)):
                valid = [rng.gauss(0, 1) for _ in range(dim)]
                invalid = [
                    valid[1:] + [bad_value] for bad_value in (None, nan, inf, -inf)
                ]
                choices = [valid] * 12 + [
                    [0.1] * dim,
                    None,
                    [],
                    valid[1:],
                    valid + [0],
                    *invalid,
                ]
                rows += [
                    (product_id, backbone, at(minute), rng.choice(choices))
                ] * rng.randint(1, 2)
    return rows


def _build_checkpoints() -> list[tuple]:
    def random_weights(*shape):
        return rng.normal(0, 0.3, shape).tolist()

    rng, rows = np.random.default_rng(0), []
    runs = [
        ("resnet", 128, ARTICLE_TYPES[:9]),
        ("resnet", 128, ["Unknown", "Unheard of"]),
    ]
    runs += [("vit", 48, ARTICLE_TYPES[::-2]), ("grid", 48, ARTICLE_TYPES[:4])]
    for run, (backbone, dim, classes) in enumerate(runs):
        for name in ("best_model", "final_model"):
            is_vit = backbone == "vit"
            hidden = (
                (None, None)
                if is_vit
                else (random_weights(512, dim), random_weights(512))
            )
            norm = (
                (random_weights(dim), random_weights(dim)) if is_vit else (None, None)
            )
            out = (
                random_weights(len(classes), dim if is_vit else 512),
                random_weights(len(classes)),
            )
            metadata = (len(rows), run, name, backbone, 3, 50.0, len(classes), classes)
            rows.append(metadata + hidden + norm + out)
    return rows[::-1]


def _build_logit_log(rng) -> list[tuple]:
    edge_cases = [
        None,
        [],
        [1, None, 3],
        [1, nan, 3],
        [inf, 0, 0],
        [-inf, 0, 0],
        [1, 3, 3],
        [0, 0, 0],
    ]
    edge_cases += [
        [1000, 1001, -1000],
        [-1000, -999, -1000],
        [500, 500, -500],
        [-0.0, 0.0, -1],
    ]
    rows = [
        (9, 1, "val", 0, "1", 0, [0, 1], at(0)),
        (9, 2, "val", 0, "1", None, [0, 1], at(0)),
    ]
    for run, epoch, split in [
        (1, 1, "train"),
        (1, 1, "val"),
        (1, 3, "val"),
        (2, 4, "train"),
    ]:
        for sample in rng.sample(range(160), 110) + [10**12]:
            logits = rng.choice([[rng.gauss(0, 2) for _ in range(3)]] * 20 + edge_cases)
            label = rng.choice([0, 1, 2] * 5 + [-1, 3, 2**31 - 1, None])
            row = (
                run,
                epoch,
                split,
                sample,
                rng.choice(PRODUCT_IDS),
                label,
                logits,
                at(sample % 150),
            )
            rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _build_epoch_log(rng) -> list[tuple]:
    def random_metric():
        edge_cases = [
            None,
            nan,
            inf,
            -inf,
            0.0,
            -0.0,
            -3.0,
            80.125,
            80.13,
            80.125,
            0.00005,
            1e23,
        ]
        return rng.choice(edge_cases) if rng.random() < 0.2 else rng.uniform(0, 100)

    rows = []
    for run in range(26):
        for phase, num_epochs in (
            (1, rng.choice([0, 5, 5])),
            (2, rng.choice([0, 3, 15, 15, 15])),
        ):
            for epoch in range(num_epochs):
                for minute in rng.sample(range(401), rng.choice([0, 1, 1, 1, 1, 2])):
                    row = (
                        run,
                        phase,
                        epoch,
                        random_metric(),
                        random_metric(),
                        random_metric(),
                        random_metric(),
                        at(minute),
                    )
                    rows += [row] * rng.choice([1, 1, 2])
    rows += [(100, 2, epoch, 1.0, 1.0, 1.0, 0.0, at(0)) for epoch in range(60)]
    rows += [
        (101, 2, epoch * 9000, 1.0, 1.0, 1.0, 50 + epoch / 700, at(0))
        for epoch in range(30)
    ]
    return rows + [(1, 1, 7, 1.0, 1.0, 1.0, 1.0, at(400))]
