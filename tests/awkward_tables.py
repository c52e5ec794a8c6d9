"""A small test dataset in which nearly every row covers an edge case.

All passwords, addresses, tokens, card numbers and corrupt files here are synthetic test data.
"""

import json
from datetime import date, datetime
from decimal import Decimal

MAX_LONG = 2**63 - 1

# Licensed IDs: 18 is a root, 65 is an internal node, 67 is in a cycle and 700 has no theme row.
THEMES = [
    (18, "Licensed root", None),
    (2, "Child", 18),
    (3, "Grandchild", 2),
    (4, "Original root", None),
    (65, "Licensed branch", 4),
    (6, "Child", 65),
    (7, "Own parent", 7),
    (8, None, 700),
    (67, "Licensed, on a cycle", 11),
    (11, "On a cycle", 67),
    (12, "Below a cycle", 11),
    (20, "", 21),
    (21, "Long cycle", 22),
    (22, "Long cycle", 20),
    (23, "Below a self-loop", 7),
]

BRICK_SETS = [
    ("A", 'Tower, "Grand" \\ edition', 2020, 3, 8),
    ("B", " padded\nover two lines ", 2023, 3, 11),
    ("C", None, 2012, 4, None),
    ("D", "", 2021, 6, 2),
    ("E", "Only spares", 2022, 7, 2),
    ("F", "Unknown theme 風", 0, 42, 1),
    ("G", "No theme", None, None, 1),
    ("H", "No inventory", 2030, 8, 0),
    ("I", "Emptied by its revision", -(2**31), 12, 5),
    ("0013-2", "Far-apart colours", None, 20, 5),
]

BRICK_PARTS = [
    ("48", "Plate", 1, "Plastic"),
    ("0048", "Tyre", None, " RUBBER "),
    ("x", "Cape", 2, ""),
    ("y", None, 2, None),
]

COLORS = [
    (1, "Black", "000000", "f"),
    (2, "Clear", "1e3000", "t"),
    (3, "Misspelled", None, "True"),
    (65, "Unflagged", "ffffff", None),
]

INVENTORIES = [
    (1, 1, "A"),
    (2, 2, "A"),
    (3, 1, "B"),
    (4, 1, "C"),
    (5, 1, "D"),
    (6, 1, "D"),
    (7, 1, "E"),
    (8, 1, "F"),
    (9, 1, "G"),
    (10, 1, "Z"),
    (11, None, "H"),
    (12, 1, None),
    (13, 5, "I"),
    (14, 2, "I"),
    (15, 1, "I"),
    (16, 1, " A"),
    (5_000_000_000, -1, "0013-2"),
]

INVENTORY_PARTS = [
    (1, "48", 1, 99, "f"),
    (1, "y", 1, 1, "f"),
    (2, "48", 1, 4, "f"),
    (2, "0048", 2, 2, "f"),
    (2, "0048", 2, 1, "f"),
    (2, "x", 3, 1, "t"),
    (3, "48", 1, 10, "True"),
    (4, "48", 1, 1, "f"),
    (4, None, None, 1, "f"),
    (4, "48", 3, 5, None),
    (5, "x", 1, 1, "f"),
    (6, "gone", 2, 1, "f"),
    (7, "48", 1, 2, "t"),
    (8, "48", 1, -1, "f"),
    (9, "48", 1, None, "f"),
    (10, "48", 1, 1, "f"),
    (14, "48", 1, 1, "f"),
    (15, "x", 1, 1, "f"),
    (99, "48", 1, 1, "f"),
    (None, "48", 1, 1, "f"),
    (None, None, None, None, None),
    *[
        (5_000_000_000, "48", color, 2**31 - 1, "f")
        for color in (1, 1, 63, 64, 65, -1, -63, -64, MAX_LONG)
    ],
]

MINIFIGS = [("fig-1", "Pilot", 11), ("fig-2", "Cook", 10), ("fig-3", None, None)]

INVENTORY_MINIFIGS = [
    (1, "fig-1", 9),
    (2, "fig-1", 1),
    (2, "fig-2", 2),
    (3, "fig-3", None),
    (5, "fig-gone", 1),
    (7, None, 1),
    (7, None, 1),
    (None, "fig-1", 1),
    (5_000_000_000, "fig-2", -20),
]

SET_LIFECYCLE = [
    ("A", date(2020, 3, 31), None),
    ("A", date(2020, 5, 1), date(2025, 7, 1)),
    ("B", date(2024, 1, 1), date(2025, 7, 2)),
    ("B", date(2024, 1, 1), date(2025, 7, 2)),
    ("C", date(2012, 1, 1), date(2026, 1, 2)),
    ("D", date(2021, 6, 1), None),
    ("E", date(2022, 1, 1), date(2024, 1, 2)),
    ("F", None, date(2020, 1, 1)),
    ("G", date(2022, 1, 1), date(2021, 1, 1)),
    ("H", date(2026, 1, 1), None),
    ("0013-2", date(2024, 1, 1), date(2024, 1, 1)),
    ("Z", date(2023, 1, 1), None),
    (None, date(2023, 1, 1), None),
]


def _make_quote(
    quote_id, set_num, list_price, resale_price, quoted_at, received_at=None
):
    prices = [
        None if price is None else Decimal(price)
        for price in (list_price, resale_price)
    ]
    received_ts = datetime.fromisoformat(received_at or quoted_at or "2025-01-01")
    return (
        quote_id,
        set_num,
        None,
        *prices,
        quoted_at and datetime.fromisoformat(quoted_at),
        received_ts,
    )


SET_PRICES = [
    _make_quote(1, "A", "10.00", "15.00", "2025-06-29 23:59:59"),
    _make_quote(
        2, "A", "10.00", "1500.00", "2025-06-30 00:00:00", "2025-07-07 00:00:00"
    ),
    _make_quote(4, "A", "10.00", "9.99", "2025-09-28 02:30:00"),
    _make_quote(
        3, "A", "10.00", "12.00", "2025-09-28 02:30:00", "2025-10-05 02:30:00.000001"
    ),
    _make_quote(5, "B", "0.01", "9999999999.99", "2025-07-01"),
    _make_quote(6, "B", "0.00", "5.00", "2025-08-01"),
    _make_quote(7, "C", "20.00", "-1.00", "2025-08-01"),
    _make_quote(8, "C", "20.00", "20.00", "2025-08-01"),
    _make_quote(9, "C", None, "5.00", "2025-08-02"),
    _make_quote(10, "D", "5.00", "5.00", None),
    _make_quote(11, None, "5.00", "5.00", "2025-08-01"),
    _make_quote(12, "A ", "5.00", "6.00", "2025-08-01"),
    _make_quote(13, "A", "10.00", "11.00", "2021-01-01", "2025-12-31"),
    _make_quote(1, "A", "10.00", "15.00", "2025-06-29 23:59:59"),
    _make_quote(6, "B", "0.00", "5.00", "2025-08-01"),
]


def supplier_file(file_id, table, week, csv_text):
    return (
        file_id,
        table,
        date.fromisocalendar(2025, week, 1),
        datetime(2025, 12, 1),
        csv_text,
    )


SETS_HEADER = "set_num,name,year,theme_id,num_parts"
PARTS_HEADER = "inventory_id,part_num,color_id,quantity,is_spare"

_SET_RECORDS = [
    'A,"Tower, ""Grand"" \\ edition",2020,3,8',
    "B,First,2023,3,11",
    'B,"",2023,,-007',
    "",
    "N1, new\rset ,2025,4,1",
    'N2,"""",2025,4,1',
    'N3,"unclosed,2025,4,1',
    'N4,stray"quote,2025,4,1',
    'N5,"closed"early,2025,4,1',
    "N6,short,2025,4",
    "N7,long,2025,4,1,",
    '"",no key,x,4,1',
    "N8,,2147483648,4,1",
    "N9,,+1,4,1",
    "N10,, 1,4,1",
    "N11,,1.0,4,1",
    "N12,,٣,4,1",
    "N13,,-2147483648,9223372036854775807,1",
    "N14,,1,9223372036854775808,1",
    " ",
    "N15,,1,1,1\r",
]

SUPPLIER_FILES = [
    supplier_file(1, "brick_sets", 3, "\n".join([SETS_HEADER, *_SET_RECORDS])),
    supplier_file(
        2, "inventories", 3, '"set_num",extra,id,version\r\nN1,,30,1\r\nC,"a,b",3,2\r\n'
    ),
    supplier_file(
        3, "inventory_parts", 5, f"{PARTS_HEADER}\n2,48,1,1,f\n2,48,1,1,f\n30,x,9,,\n"
    ),
    supplier_file(
        4,
        "inventory_parts",
        5,
        f"{PARTS_HEADER}\n30,0048,2,3,f\n4,48,1,1,True\n,x,1,1,f",
    ),
    supplier_file(5, "brick_sets", 4, None),
    supplier_file(6, "brick_sets", 4, ""),
    supplier_file(7, "inventories", 4, "id,version,set_num\n\n"),
    supplier_file(8, "inventories", 4, "id,version,set_num,id\n1,1,A,1"),
    supplier_file(9, "inventories", 4, "set_num,,ID, version\nA,,1,1"),
    supplier_file(10, "inventories", 4, 'id,"version,set_num\n1,1,A'),
    supplier_file(11, "inventories", 4, "\nid,version,set_num\n1,1,A"),
    supplier_file(12, "notes/2025: 100%", 4, "A note\nthat is no table"),
    supplier_file(13, "", 4, "a\nb"),
    # Late-arriving files from an earlier week, followed by a duplicate of an earlier file.
    supplier_file(
        14, "inventory_parts", 2, f"{PARTS_HEADER}\n2,y,1,7,f\n5,y,,7,f\n6,y,2,1,t"
    ),
    supplier_file(15, "brick_sets", 2, f"{SETS_HEADER}\nB,Stale,1999,3,1\nD,,2021,6,2"),
    supplier_file(
        3, "inventory_parts", 5, f"{PARTS_HEADER}\n2,48,1,1,f\n2,48,1,1,f\n30,x,9,,\n"
    ),
]

START_MS = 1_750_000_000_000


def event(event_type, t_ms, **data):
    return {"type": event_type, "timestamp": START_MS + t_ms, "data": data}


def edit(action, from_ms, to_ms=None, factor=None, node=None):
    return {
        "action": action,
        "from_ms": from_ms,
        "to_ms": to_ms,
        "factor": factor,
        "node": node,
    }


def make_annotation(title, t_ms, section="Intro", color=None, autopause=None):
    return (section, title, t_ms, color, autopause)


def recording(recording_id, events, annotations=None, edits=None):
    events_json = json.dumps(events) if isinstance(events, list) else events
    received_at = datetime(2025, 3, 1 + recording_id % 3, 23, 30)
    return (recording_id, "Walkthrough", received_at, events_json, annotations, edits)


_PAGE = {"id": 1, "childNodes": [{"id": 2, "textContent": "by\nann@mail.example"}]}

_BUSY_SESSION = recording(
    1,
    [
        event(2, 1_000, node=_PAGE),
        event(4, 0, href="https://app.example/in?k=tok_0123456789abcdef&u=1"),
        None,
        {"type": None, "timestamp": START_MS - 5},
        {"type": "3", "timestamp": START_MS - 5},
        {"type": 3, "timestamp": START_MS - 0.5},
        {"type": True, "timestamp": START_MS},
        json.dumps(event(3, 1)),
        [event(3, 1)],
        7,
        event(3, 2_000, source=5, id=2, inputType="password", text="made-up"),
        event(3, 2_000, source=5, id=2, inputType="password", text=None),
        event(3, 2_000, source=5, id=2, inputType="password", text="***"),
        event(3, 3_000, source=2, type=2, id=5_000_000_000),
        event(3, 3_000, source=2, type=2, id=5_000_000_000),
        event(3, 2_500, source="2", type=2, id=1.5),
        event(
            5, 10_000, tag="error", text='é "0000-1111 22223333" 00001111222233334 🚀'
        ),
        event(5, 10_001, tag="ping", text="a@b.co1x@c.de\tok_0123456789abcdef"),
        {"type": 4, "timestamp": START_MS + 60_000},
    ],
    annotations=[
        make_annotation("Late", 999_999),
        make_annotation("Tied, first", 2_000, color="#fff", autopause=True),
        make_annotation(None, 2_000, section=None),
        None,
        make_annotation("No time", None),
        make_annotation("Before the start", -5),
    ],
    edits=[
        edit("speed", 1_000, 3_000, 2.0),
        edit("speed", 2_000, 12_000, 0.5),
        edit("speed", 2_500, 2_800, 10.0),
        edit("speed", 1_000, 3_000, 2.0),
        edit("speed", 20_000, MAX_LONG, 3.0),
        edit("speed", -1, 9_000, 50.0),
        edit("speed", 0, 9_000, float("inf")),
        edit("speed", 0, 9_000, float("nan")),
        edit("speed", 0, 9_000, 0.0),
        edit("cut", -10, 0),
        edit("cut", 2_400, 10_000),
        edit("cut", 2_450, 2_460),
        edit("cut", 70_000, 0),
        edit("cut", 0, None),
        edit("CUT", 0, 99_999),
        None,
        edit("click", 3_000, node=9),
        edit("click", 3_000, node=8),
        edit("click", 500_000, node=9),
        edit("click", -1, node=9),
        edit("click", 5),
    ],
)

RECORDINGS = [
    _BUSY_SESSION,
    recording(
        2, [event(2, 0)], [], [edit("cut", 0, MAX_LONG), edit("click", 4, node=1)]
    ),
    recording(
        3,
        [event(2, 0), event(3, 0)],
        [make_annotation("All cut", 0)],
        [edit("cut", 0, 0)],
    ),
    recording(4, ' [ {"timestamp" : 5 ,\n "type" : 3} ] ', edits=[]),
    recording(
        5, [], [make_annotation("Nothing to cover", 0)], [edit("click", 0, node=1)]
    ),
    recording(6, [None, {}]),
    recording(7, None),
    recording(8, ""),
    recording(9, json.dumps(event(2, 0))),
    recording(10, json.dumps([event(2, 0)])[:-1]),
    recording(11, json.dumps([event(2, 0)]) + " trailing"),
    recording(12, json.dumps([event(2, 0)]) + "]"),
    recording(13, json.dumps([event(2, 0)]) + ",[1]"),
    recording(14, "[{'type': 2, 'timestamp': 1}]"),
    recording(15, "null"),
    _BUSY_SESSION,
]

TABLES = {
    "themes": THEMES,
    "brick_sets": BRICK_SETS,
    "brick_parts": BRICK_PARTS,
    "colors": COLORS,
    "inventories": INVENTORIES,
    "inventory_parts": INVENTORY_PARTS,
    "minifigs": MINIFIGS,
    "inventory_minifigs": INVENTORY_MINIFIGS,
    "set_lifecycle": SET_LIFECYCLE,
    "set_prices": SET_PRICES,
    "supplier_files": SUPPLIER_FILES,
    "recordings": RECORDINGS,
}
