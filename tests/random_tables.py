"""Generate random tables from small value pools, so ties, nulls and orphan rows are common.

Only the real tables' guarantees are enforced: keys are unique, and rows sharing an id are exact
duplicates. The secrets and corrupt text are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from studwork.operators.feed import FEED_TABLES
from studwork.sources.schemas import CATALOG_SCHEMAS

THEMES = [*range(1, 20), 65, 67]
SETS = [f"{n}-1" for n in range(60)] + ["", " 1-1", "é", "é", "￿", "🚀"]
PARTS = ["1", "01", "a", "A", "", " "]
INVENTORIES = list(range(150))
FLAGS = ["f"] * 6 + ["t", "t", "T", ""]
NAMES = ["x", "", "a,b", '"']
DAYS = [date(year, month, 1) for year in range(2019, 2027) for month in (1, 7)]
DAYS += [day - timedelta(days=1) for day in DAYS]
MOMENTS = [datetime(2024, 12, 20) + timedelta(hours=84 * n) for n in range(60)]
PRICES = [
    Decimal(text) for text in ("-1", "0", "0.03", "9.99", "10", "14.5", "3333.33")
]
TEXTS = ["plain", "", "a@b.example", "key_0123456789abcdef", "0000 1111-22223333"]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def choose_or_null(pool):
        return None if rng.random() < 0.08 else rng.choice(pool)

    def make_keyed_rows(keys, *pools):
        return [
            (key, *map(choose_or_null, pools)) for key in keys if rng.random() < 0.9
        ]

    def make_rows(count, *pools):
        return [tuple(map(choose_or_null, pools)) for _ in range(count)]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 4)

    def make_supplier_file(file_id):
        table = rng.choice(FEED_TABLES)
        columns = [*CATALOG_SCHEMAS[table].names, "extra"]
        header = rng.sample(columns, len(columns) - (rng.random() < 0.15))
        pools = {
            "set_num": SETS,
            "name": ["x", '"a,b"'],
            "part_num": PARTS,
            "is_spare": FLAGS,
        }

        def make_field(name):
            pool = (
                ['"', "", '""', "-", "\r"]
                if rng.random() < 0.04
                else pools.get(name, THEMES)
            )
            return str(rng.choice(pool))

        records = [",".join(map(make_field, header)) for _ in range(rng.randrange(8))]
        text = rng.choice(["\n", "\r\n", "\n\n"]).join([",".join(header), *records])
        return (
            file_id,
            table,
            rng.choice(DAYS[:3]),
            rng.choice(MOMENTS),
            choose_or_null([text]),
        )

    def make_event():
        pools = {
            "source": [0, 2, 2, 5],
            "type": [1, 2],
            "id": [1, 2],
            "inputType": ["text", "password"],
            "tag": ["error", "ping"],
            "text": TEXTS,
            "href": TEXTS,
        }
        data = {
            name: choose_or_null(pool)
            for name, pool in pools.items()
            if rng.random() < 0.7
        }
        timestamp = choose_or_null(range(0, 9_000, 500))
        return {
            "type": choose_or_null([2, 3, 3, 4, 5]),
            "timestamp": timestamp,
            "data": choose_or_null([data]),
        }

    def make_recording(recording_id):
        times = range(-500, 10_000, 500)
        events = json.dumps([make_event() for _ in range(rng.randrange(12))])
        cues = make_rows(rng.randrange(5), NAMES, NAMES, times, NAMES, [True, False])
        actions = ["cut", "speed", "speed", "click"]
        edits = make_rows(
            rng.randrange(9), actions, times, times, [-1.0, 0.25, 1.0, 4.0], [7]
        )
        nullable_fields = [choose_or_null([value]) for value in (events, cues, edits)]
        return recording_id, None, rng.choice(MOMENTS), *nullable_fields

    quotes = make_keyed_rows(range(400), SETS, [1, 2, 3], PRICES, PRICES, MOMENTS)
    return {
        "themes": make_keyed_rows(THEMES, NAMES, THEMES),
        "brick_sets": make_keyed_rows(SETS, NAMES, range(2012, 2028), THEMES, range(8)),
        "brick_parts": make_keyed_rows(
            PARTS, NAMES, [1], ["Plastic", " plastic", "Metal", "Unknown", ""]
        ),
        "colors": make_keyed_rows(range(60, 68), NAMES, NAMES, ["t", "f", "True"]),
        "inventories": make_keyed_rows(INVENTORIES, range(4), SETS),
        "inventory_parts": make_rows(
            900, INVENTORIES, PARTS, range(60, 68), range(-2, 5), FLAGS
        ),
        "minifigs": make_keyed_rows(PARTS, NAMES, [10, 11]),
        "inventory_minifigs": make_rows(120, INVENTORIES, PARTS, range(-1, 3)),
        "set_lifecycle": make_rows(120, SETS, DAYS, DAYS + [None] * 20),
        "set_prices": with_duplicates(
            [(*quote, rng.choice(MOMENTS)) for quote in quotes]
        ),
        "supplier_files": with_duplicates(
            [make_supplier_file(file_id) for file_id in range(60)]
        ),
        "recordings": with_duplicates(
            [make_recording(recording_id) for recording_id in range(80)]
        ),
    }
