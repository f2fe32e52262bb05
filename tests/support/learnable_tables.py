"""A small synthetic dataset whose features and images predict article type, plus some bad rows."""

from math import nan

import numpy as np

from tests.support import pictures
from tests.support.odd_tables import at
from trinket.vocabulary import FEATURE_DIMS

CATEGORY_COLOURS = {
    "Watches": (200, 30, 30),
    "Belt/Strap": (30, 200, 30),
    "Écharpe": (30, 30, 200),
}
NUM_PRODUCTS = 150


def build_learnable_rows() -> dict[str, list[tuple]]:
    """Build the rows for each training input table, keyed by table name."""
    rng = np.random.default_rng(0)
    categories = list(CATEGORY_COLOURS)
    records = []
    split_rows = []
    raw = []
    processed = []
    features = []
    for i in range(NUM_PRODUCTS):
        product_id, category = str(i), categories[i % len(categories)]
        split = "val" if i % 5 == 0 else "train"
        for _ in range(2 if i % 11 == 0 else 1):
            records.append(f"{product_id},{category}")
            split_rows.append(
                (3 * len(split_rows), split, product_id, category, None, None, None)
            )
        if i % 23 == 0:
            continue

        image = pictures.encode_png(
            pictures.random_pixels(8, 6, i) // 8 + np.uint8(CATEGORY_COLOURS[category])
        )
        image = image[:40] if i % 29 == 0 else image
        raw.append((f"images/{product_id}.jpg", at(0), len(image), image))
        processed.append(
            (f"{split}/{category.replace('/', '_')}/{product_id}.jpg", *raw[-1][1:])
        )
        for backbone, dim in FEATURE_DIMS.items():
            signal = np.arange(dim) % len(categories) == categories.index(category)
            features.append(
                (product_id, backbone, at(1), rng.normal(signal, 0.3).tolist())
            )
            features.append(
                (product_id, backbone, at(0), rng.normal(0, 1, dim).tolist())
            )
            features.append((product_id, backbone, at(2), [nan] * dim))

    split_rows.append((-1, "val", "unheard of", "Only in val", None, None, None))
    csv_text = "\n".join(
        ["id,articleType", *records, "NA,Watches", "1,Watches,extra", "900,Shirts"]
    )
    return {
        "style_files": [("styles.csv", at(0), csv_text)],
        "accessory_types": [(category,) for category in categories],
        "image_files": raw,
        "split_rows": split_rows,
        "processed_files": processed,
        "image_features": features,
    }
