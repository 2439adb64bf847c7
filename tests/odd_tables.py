"""Small input tables of edge-case values. All text is synthetic test data."""

import random
from datetime import datetime, timedelta

import numpy as np

from tests.support import INF, NAN, encode_png

# Synthetic fragments used to build deliberately malformed catalog text.
LABELS = [
    "Item Name:",
    "ITEM NAME:",
    "item name:",
    "Bullet Point 1:",
    "Product Description:",
    "Value:",
    "value:",
    "Unit:",
    "Brand:",
    "brand:",
    "by",
    "From",
    "Material:",
    "made of",
    "made from",
    "constructed of",
    "high-quality",
    "premium",
    "Weight:",
    "Dimensions:",
    "size:",
    "measurements:",
    "length:",
    "width:",
    "height:",
    "L x W x H:",
    "pack of",
    "Set of",
    "qty:",
    "quantity:",
    "count:",
]
NUMBERS = [
    "0",
    "1",
    "2",
    "12",
    "250",
    "007",
    "7.",
    ".5",
    ".",
    "1.2.5",
    "12.5",
    "1,200",
    "9" * 20,
    "٣",
    "²",
    "3x4x5",
    "2.5 x 4 x 0",
    '3" x 4in x 5cm',
    "1.2.3 x 4 x 5",
    "4 x 5 x 6.",
    "length: 2 by 9 width: 3. height: 4",
]
UNITS = [
    "oz",
    "Oz",
    "fl oz",
    "floz",
    "fluid ounces",
    "ounce",
    "lb",
    "lbs",
    "pounds",
    "kg",
    "g",
    "grams",
    "gallons",
    "gal",
    "ml",
    "l",
    "liter",
    "inches",
    "inche",
    "in",
    "ft",
    "feet",
    "cm",
    "mm",
    "pack",
    "-pack",
    "count",
    "counter",
    "ct",
    "pcs",
    "pc",
    "pieces",
    "pk",
    "set",
    "qty",
    "x",
]
WORDS = [
    "Acme",
    "ACME",
    "acme",
    "O'Neil",
    "A&B",
    "Q",
    "3M",
    "Élan",
    "cafe\u0301",
    "café",
    "ﬁne",
    "™",
    "Модель",
    "软木",
    "😀",
    "\U0001d400",
    "snake_case",
    "stainless steel",
    "wood",
    "wooden",
    "silk",
    "hand-crafted",
    "handcrafted",
    "customer",
    "high end",
    "limited edition",
    "feature",
    "tea",
    "toy",
    "usb-c",
    "C++",
    "++",
    ".net",
    "hot sauce",
    "kettle",
    "the",
    "and",
    "http://a.example/1",
    "www",
    "wwwx",
    "$4.99",
    "Wow!?",
    "A" * 29,
    "B" * 30,
    "a|b",
    "\\E",
]
SEPARATORS = [
    "",
    "",
    " ",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\u2028",
    "\x85",
    ", ",
    ". ",
]
BRANDS = [None, "", "unknown", "Unknown", "acme ", "Élan", *["Acme"] * 6, *WORDS]
PUNCTUATED_KEYWORDS = ["usb-c", "USB-C", "c++", "++", ".net", "\\e"]

PRICES = [
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    0.0,
    0.005,
    9.99,
    9.99,
    9.99,
    10.0,
    25.0,
    100.0,
    1e6,
]
FIRST_TEST_ID = 380


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def make_text() -> str | None:
        if rng.random() < 0.08:
            return rng.choice([None, "", " \n\xa0", "\n", "ab", "Item Name: Same text"])
        parts = []
        for _ in range(rng.randint(1, 9)):
            for fragments in rng.choice(
                [(LABELS, WORDS), (LABELS, NUMBERS, UNITS), (NUMBERS, UNITS)]
            ):
                parts += [rng.choice(fragments), rng.choice(SEPARATORS)]
            parts += [rng.choice(WORDS), rng.choice(SEPARATORS)] * rng.randint(0, 2)
        return "".join(parts[rng.choice([0, 2]) :])

    def make_price() -> float | None:
        return (
            rng.choice(PRICES)
            if rng.random() < 0.5
            else round(rng.lognormvariate(3, 1), 2)
        )

    def make_image_url() -> str | None:
        edge_cases = [
            None,
            "",
            "///",
            "plain.jpg",
            "https://b.example/1.jpg/",
            "https://a.example/2?v=1",
        ]
        return rng.choice([*edge_cases, f"https://a.example/{rng.randint(1, 40)}.jpg"])

    def make_nullable_id() -> int | None:
        return rng.choice([None, 400, rng.randint(370, 530)])

    def make_scores() -> list[float | None]:
        mean = rng.uniform(1, 4)
        edge_cases = [None, NAN, INF, -INF, -2.0, 100.0]
        return [
            rng.choice(edge_cases) if rng.random() < 0.05 else rng.gauss(mean, 0.3)
            for _ in range(5)
        ]

    def make_embedding() -> list | None:
        valid_vector = [rng.gauss(0, 0.2) for _ in range(32)]
        edge_cases = [None, [], valid_vector[:5], [0.0] * 32, [*valid_vector, 1.0]]
        edge_cases += [[NAN, *valid_vector[1:]], [None, *valid_vector[1:]]]
        return rng.choice(edge_cases) if rng.random() < 0.2 else valid_vector

    def make_image() -> bytes:
        shape = (rng.randint(1, 9), rng.randint(1, 9), rng.choice([1, 3, 4]))
        noise = np.random.default_rng(rng.randint(0, 5)).integers(
            0, 256, shape, np.uint8
        )
        valid_png = encode_png(noise, [rng.randint(0, 4) for _ in range(3)])
        return rng.choice(
            [valid_png] * 6 + [b"", valid_png[:-5], b"<html>not found</html>"]
        )

    def make_number() -> float | None:
        return rng.choice(
            [None, NAN, INF, 0.0, *(round(rng.gauss(0, 3), 2) for _ in range(8))]
        )

    def make_update(update_id: int) -> tuple:
        event_time = datetime(2025, 3, 3) + timedelta(hours=12 * rng.randint(0, 8))
        product_id = rng.choice(
            [None, 5, 5, 5, rng.randint(0, 40), rng.randint(900, 920)]
        )
        arrival_time = event_time + timedelta(days=rng.choice([0, 0, 9]))
        record = (make_text(), make_image_url(), make_price())
        return (
            update_id,
            product_id,
            *record,
            rng.choice([event_time] * 9 + [None]),
            arrival_time,
        )

    def make_listing(listing_id: int) -> tuple:
        brand = rng.choice(BRANDS)
        category = rng.choice(
            [None, "Toys", "Toys", "toys", "Home", f"Rare {listing_id}"]
        )
        sparse_feature = 0.0 if rng.random() < 0.9 else make_number()
        texts = (make_text(), make_text(), rng.choice([None, "ab cd"]))
        return (
            listing_id,
            *texts,
            brand,
            category,
            make_number(),
            make_number(),
            sparse_feature,
            make_price(),
        )

    # The train and test catalogs have overlapping ids.
    train_ids = range(-20, 400)
    test_ids = range(FIRST_TEST_ID, 500)
    updates = [make_update(update_id) for update_id in rng.sample(range(1000), 120)]
    fold_scores = [
        (i, fold, *make_scores()) for i in range(390, 510) for fold in range(i % 6)
    ]
    return {
        "catalog_train": [
            (i, make_text(), make_image_url(), make_price()) for i in train_ids
        ],
        "catalog_test": [(i, make_text(), make_image_url()) for i in test_ids],
        "catalog_updates": updates + updates[:10],
        "true_prices": [(i, make_price()) for i in range(390, 520)]
        + [(600, 0.0), (601, 0.0)],
        "run_predictions": [
            *(("whole", i, rng.uniform(1, 60)) for i in test_ids),
            *(("messy", make_nullable_id(), make_price()) for _ in range(300)),
            ("strangers", 9000, 5.0),
            ("unpriced", 400, None),
            ("zeros", 600, 0.0),
            ("zeros", 601, -3.0),
        ],
        "oof_scores": [
            (i, rng.choice([0, 1, 2, 7]), *make_scores()) for i in range(-10, 420)
        ],
        "test_scores": fold_scores + fold_scores[::7],
        "image_files": [
            (i, f"{rng.randint(1, 20)}.jpg", make_image()) for i in range(0, 520, 7)
        ],
        "text_embeddings": [(i, make_embedding()) for i in range(520) if i % 9],
        "listings": [make_listing(i) for i in range(-30, 270)],
        "word_lists": [
            *(("category", "Tech", 2, term) for term in PUNCTUATED_KEYWORDS),
            *(
                ("category", "Food", 3, term)
                for term in ["hot sauce", "tea", "café", "kettle", ""]
            ),
            *(
                ("category", "Home", 2, term)
                for term in ["kettle", "kettle", "wood", "never seen"]
            ),
            ("category", "Food", 1, "absent"),
            *(("stop", "english", 1, term) for term in ["The", "and", "of", "and"]),
            ("stop", "german", 2, "in"),
        ],
    }
