"""A small shop dataset whose prices follow a known formula, with edge-case rows mixed in.

Products, brands and texts are synthetic test data. Each price is the base price of the product's
category times the square root of its pack size, with log-normal noise.
"""

import random

import numpy as np

from tests.odd_tables import make_edge_case_tables
from tests.support import encode_png

BASE_PRICES = {"tea": 4, "puzzle": 12, "kettle": 30, "charger": 70}
BRANDS = ["Acme", "Bolt", "Élan", "Dune"]
FILLER_WORDS = (
    "the plain light round blue small sturdy daily soft warm neat and".split()
)


def make_shop_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    # Start with every fifth edge-case row; their ids don't overlap the shop ids generated below.
    tables = {name: rows[::5] for name, rows in make_edge_case_tables().items()}
    tables["word_lists"] += [
        ("category", category.title(), 9, category) for category in BASE_PRICES
    ]
    tables["catalog_train"] += [
        (998, "Value: " + "9" * 400, None, 5.0),
        (999, None, None, 5.0),
    ]
    tables["catalog_test"] += [
        (997, "tea 1 " * 5000, None),
        (998, "", None),
        (999, None, None),
    ]

    for sample_id in range(1000, 2500):
        category, brand, pack_size = (
            rng.choice(list(BASE_PRICES)),
            rng.choice(BRANDS),
            rng.choice([1, 2, 12]),
        )
        price = round(
            BASE_PRICES[category] * pack_size**0.5 * rng.lognormvariate(0, 0.1), 2
        )
        title = f"{brand}, {category}, Pack of {pack_size}"
        description = " ".join(rng.sample(FILLER_WORDS, 5))
        content = f"Item Name: {title}\nProduct Description: {description}\nValue: {pack_size}.0\n"
        if sample_id < 2000:
            tables["catalog_train"].append((sample_id, content, None, price))
        else:
            tables["catalog_test"] += [
                (sample_id, content, None),
                (-sample_id, content, None),
            ]
            tables["true_prices"].append((sample_id, price))

        embedding = [float(category == name) for name in BASE_PRICES] + [
            rng.gauss(0, 0.1) for _ in range(28)
        ]
        tables["text_embeddings"].append((sample_id, embedding))
        if rng.random() < 0.1:
            grey_pixels = np.full((2, 2, 1), rng.randrange(256), np.uint8)
            tables["image_files"].append(
                (sample_id, "grey.png", encode_png(grey_pixels))
            )
        fields = (
            title,
            description,
            None,
            brand,
            category,
            float(pack_size),
            rng.gauss(0, 1),
            None,
        )
        tables["listings"].append((sample_id, *fields, price))
    return tables
