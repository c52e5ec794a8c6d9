"""Test recording replay against a reference player that copies the page on every mutation."""

import json
import random
from functools import reduce

import pytest

from studwork.operators.recordings import events, player
from studwork.operators.recordings.page_tree import Page
from studwork.operators.recordings.replay import replay_safe_cut
from studwork.queries import recordings, recordings_sql
from studwork.session import session_settings
from studwork.sources.parquet import read_table
from studwork.sources.schemas import RECORDING_TABLES
from tests.awkward_tables import START_MS, make_annotation, edit, event, recording
from tests.helpers import assert_same_rows, make_df, run_sql, as_tuples, write_tables


def node(node_id, *children):
    return {"id": node_id, "childNodes": list(children)}


def mutation_event(t_ms, removes=(), adds=()):
    return event(
        3,
        t_ms,
        source=0,
        removes=[{"id": node_id} for node_id in removes],
        adds=[{"parentId": parent, "node": added} for parent, added in adds],
    )


def node_paths(tree, ancestors=()):
    """Map each node id to the path of nodes from the root to that node."""
    paths = {tree["id"]: (*ancestors, tree)} if tree else {}
    for child in tree["childNodes"] if tree else []:
        paths |= node_paths(child, (*ancestors, tree))
    return paths


def prune_tree(tree, excluded_ids):
    excluded_ids.add(tree["id"])
    children = (
        child
        for child in tree.get("childNodes") or []
        if child["id"] not in excluded_ids
    )
    return tree | {
        "childNodes": [prune_tree(child, excluded_ids) for child in children]
    }


def insert_child(tree, parent_id, new_child, next_id):
    children = [
        insert_child(child, parent_id, new_child, next_id)
        for child in tree["childNodes"]
    ]
    if tree["id"] == parent_id:
        children.insert(
            [*(child["id"] for child in children), next_id].index(next_id), new_child
        )
    return tree | {"childNodes": children}


def with_addition(page, addition):
    paths = node_paths(page)
    added = addition["node"]
    parent_id = addition["parentId"]
    if parent_id not in paths or added["id"] in [
        ancestor["id"] for ancestor in paths[parent_id]
    ]:
        return page
    added = (
        paths[added["id"]][-1]
        if added["id"] in paths
        else prune_tree(added, set(paths))
    )
    return insert_child(
        prune_tree(page, {added["id"]}), parent_id, added, addition.get("nextId")
    )


def replay_session(session):
    """Yield the URL, the page and each node's latest input and scroll state after each event."""
    url, page, states = None, None, {}
    for step in session:
        data = step.get("data") or {}
        source = data.get("source") if step["type"] == 3 and page else None
        if step["type"] == 4:
            url = data.get("href")
        elif step["type"] == 2:
            page, states = data.get("node") and prune_tree(data["node"], set()), {}
        elif source in (3, 5) and data.get("id") in node_paths(page):
            states = states | {(data["id"], source): data}
        elif source == 0:
            page = prune_tree(
                page, {removal["id"] for removal in data.get("removes") or []}
            )
            states = {
                key: state
                for key, state in states.items()
                if key[0] in node_paths(page)
            }
            page = reduce(with_addition, data.get("adds") or [], page)
        yield url, page, states


def load_replayed_sessions(folder, table):
    """Yield each recording's id, annotations and events as (t_ms, pos, event, screen)."""
    scan_sql = f"WITH recordings AS (FROM main.{table}) SELECT * FROM ({recordings_sql.LOG_SCAN})"
    statement = f"""
        SELECT recording_id, first(events_json), first(annotations), list([t_ms, pos] ORDER BY seq)
        FROM (SELECT DISTINCT * FROM {table}) JOIN ({scan_sql}) USING (recording_id)
        GROUP BY recording_id"""
    for recording_id, events_json, annotations, order in as_tuples(
        run_sql(folder, statement)
    ):
        raw_events = json.loads(events_json)
        steps = [raw_events[pos] for _, pos in order]
        yield recording_id, annotations or [], list(
            zip(*zip(*order), steps, replay_session(steps))
        )


@pytest.fixture(scope="module")
def restless_folder(tmp_path_factory):
    """Write random sessions with so few node ids that most mutations conflict with the page."""
    rng = random.Random(7)

    def random_tree(depth):
        children = [
            random_tree(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0)
        ]
        tag = rng.choice([{}, {"tagName": "a"}, {"tagName": "A"}])
        return node(rng.randrange(12), *children) | tag

    def random_event(t_ms):
        ids = [rng.randrange(12) for _ in range(7)]
        adds = [
            {"parentId": ids.pop(), "nextId": ids.pop(), "node": random_tree(1)}
            for _ in range(3)
        ]
        candidates = [
            event(4, t_ms, href=rng.choice([None, f"/{t_ms}"])),
            event(2, t_ms, node=rng.choice([None, random_tree(3), random_tree(3)])),
            event(3, t_ms, source=0, removes=[{"id": ids[0]}], adds=adds),
            event(3, t_ms, source=5, id=ids[0], text=rng.choice([None, "", str(t_ms)])),
            event(3, t_ms, source=3, id=ids[0], x=t_ms, y=1),
            event(3, t_ms, source=2, type=2, id=ids[0]),
        ]
        return rng.choices(candidates, [1, 2, 5, 4, 3, 3])[0]

    def random_recording(recording_id):
        times = [rng.randrange(60) for _ in range(46)]
        cuts = [edit("cut", start, start + rng.choice([1, 9])) for start in times[:3]]
        annotations = [make_annotation("", t_ms) for t_ms in times[3:6]]
        return recording(
            recording_id, list(map(random_event, times[6:])), annotations, cuts
        )

    tables = {
        table: [random_recording(n) for n in range(60)] for table in RECORDING_TABLES
    }
    return write_tables(tmp_path_factory.mktemp("restless"), tables)


@pytest.fixture(scope="module", params=["sample_folder", "restless_folder"])
def played(request):
    folder = request.getfixturevalue(request.param)
    return folder, {
        table: list(load_replayed_sessions(folder, table)) for table in RECORDING_TABLES
    }


def test_kept_events_match_plain_cut(spark, sample_folder):
    result = recordings.log_replay_safe_cut(spark, sample_folder).filter(
        "origin = 'kept'"
    )
    plain_cut = run_sql(
        sample_folder, f"SELECT recording_id, pos FROM ({recordings_sql.LOG_CUT})"
    )
    assert_same_rows(result.select("recording_id", "pos"), plain_cut)


@pytest.mark.parametrize("table", RECORDING_TABLES)
def test_cut_preserves_screen_state_for_kept_events(spark, played, table):
    folder, originals = played
    uploads = events.deduplicate_recordings(read_table(spark, folder, table))
    result = replay_safe_cut(events.scan_events(uploads), uploads).sort("seq").collect()
    assert {row.origin for row in result} == {"kept", "moved", "rebuilt"}

    for recording_id, _, steps in originals[table]:
        expected_screens = {pos: screen for _, pos, _, screen in steps}
        rows = [row for row in result if row.recording_id == recording_id]
        session = [json.loads(row.event_json) for row in rows]
        assert session == sorted(session, key=lambda step: step["timestamp"])
        for row, screen in zip(rows, replay_session(session)):
            assert row.origin != "kept" or screen == expected_screens[row.pos]


def nodes_at_cues(annotations, steps):
    for annotation_pos, annotation in enumerate(annotations):
        t_ms = (annotation or {}).get("t_ms")
        screens = [
            screen
            for step_ms, _, _, screen in steps
            if t_ms is not None and step_ms <= t_ms
        ]
        _, page, states = screens[-1] if screens else (None, None, {})
        for node_id, (*ancestors, current) in node_paths(page).items():
            position = (
                (ancestors[-1]["id"], ancestors[-1]["childNodes"].index(current))
                if ancestors
                else (None, None)
            )
            input_state = states.get((node_id, 5), {})
            scroll_state = states.get((node_id, 3), {})
            content = (
                current.get("tagName"),
                current.get("textContent"),
                input_state.get("text"),
            )
            yield annotation_pos, node_id, *position, *content, scroll_state.get(
                "x"
            ), scroll_state.get("y")


def browser_steps(_, steps):
    step_number = 0
    for t_ms, pos, step, (url, page, _) in steps:
        data = step.get("data") or {}
        kind = step["type"], data.get("source"), data.get("type")
        action = {(4,): "open", (3, 5): "type", (3, 2, 2): "click"}
        action = next((action[kind[:n]] for n in (1, 2, 3) if kind[:n] in action), None)
        step_number += bool(action)
        if action == "open":
            yield step_number, pos, t_ms, action, url, *[None] * 5
        elif action:
            path = node_paths(page).get(data.get("id"), ())
            locator = ""
            for parent, child in zip([{"childNodes": path[:1]}, *path], path):
                tag = child.get("tagName")
                same_tag_ids = [
                    n["id"] for n in parent["childNodes"] if n.get("tagName") == tag
                ]
                locator += f"/{tag or ''}[{same_tag_ids.index(child['id']) + 1}]"
            target = (
                (True, path[-1].get("textContent"), locator)
                if path
                else (False, None, None)
            )
            input_text = data.get("text") if action == "type" else None
            yield step_number, pos, t_ms, action, url, input_text, data.get(
                "id"
            ), *target


@pytest.mark.parametrize(
    ("query", "by_hand"),
    [
        (recordings.log_page_replay, nodes_at_cues),
        (recordings.log_test_steps, browser_steps),
    ],
)
def test_replay_queries_match_reference_player(
    spark, played, empty_folder, query, by_hand
):
    folder, originals = played
    expected = [
        (table, recording_id, *row)
        for table, sessions in originals.items()
        for recording_id, annotations, steps in sessions
        for row in by_hand(annotations, steps)
    ]
    assert_same_rows(query(spark, folder), expected)
    assert query(spark, empty_folder).isEmpty()


def test_events_unused_by_cues_still_determine_start_time_and_validity(spark, tmp_path):
    def input_event(t_ms):
        return event(3, t_ms, source=5, id=1, text=str(t_ms))

    # Synthetic sessions. Recording 3 is deliberately truncated after its last cue.
    steps = [
        event(2, 10, node=node(1)),
        input_event(40),
        input_event(20),
        input_event(30),
    ]
    extreme_steps = [
        steps[0] | {"timestamp": -(2**63)},
        input_event(0) | {"timestamp": 2**63 - 1},
    ]
    uploads = [
        recording(
            1,
            steps,
            [
                make_annotation("", 20),
                make_annotation("", None),
                None,
                make_annotation("", -1),
                make_annotation("", 0),
            ],
        ),
        recording(2, [*steps, event(3, 0, source=1, id=1)], [make_annotation("", 20)]),
        recording(3, json.dumps(steps)[:-1], [make_annotation("", 0)]),
        recording(
            4,
            extreme_steps,
            [make_annotation("", 2**63 - 1), make_annotation("", 2**63 - 2)],
        ),
        recording(5, steps, [make_annotation("", None)]),
        recording(6, steps, []),
        recording(7, steps, None),
        recording(8, "[]", [make_annotation("", 0)]),
        recording(9, None, [make_annotation("", 0)]),
        (None, *recording(0, steps, [make_annotation("", 99)])[1:]),
    ]
    folder = write_tables(tmp_path, {"recordings": uploads * 2})
    nodes = recordings.log_page_replay(spark, folder)
    assert_same_rows(
        nodes.select("recording_id", "annotation_pos", "input_text"),
        [
            (1, 0, "30"),
            (1, 4, None),
            (2, 0, "20"),
            (4, 0, "0"),
            (4, 1, None),
            (None, 0, "40"),
        ],
    )


def test_page_replay_is_independent_of_partition_coalescing(spark, sample_folder):
    uneven_coalesce_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    with session_settings(spark, uneven_coalesce_conf):
        nodes = as_tuples(recordings.log_page_replay(spark, sample_folder))
    assert_same_rows(nodes, recordings.log_page_replay(spark, sample_folder))


def test_rebuilds_snapshot_and_locator_for_deeply_nested_page(spark):
    tree = (
        "".join(f'{{"id":{n},"tagName":"i","childNodes":[' for n in range(5_000))
        + "]}" * 5_000
    )
    click = json.dumps(
        {"type": 3, "timestamp": 9, "data": {"source": 2, "type": 2, "id": 4_999}}
    )
    snapshot = '{"type":2,"timestamp":%d,"data":{"node":' + tree + "}}"
    uploads = [recording(1, f"[{snapshot % 0},{click}]", edits=[edit("cut", 0, 0)])]
    uploads = make_df(spark, "recordings", uploads)
    events_df = events.scan_events(uploads)
    cut_df = replay_safe_cut(events_df, uploads).select("seq", "event_json")
    assert_same_rows(cut_df, [(1, snapshot % 9), (2, click)])
    assert player.extract_browser_steps(events_df).first().locator == "/i[1]" * 5_000


def test_page_moves_and_removes_many_siblings():
    ids = range(1, 100_001)
    page = Page(node(0, *map(node, ids)))
    page.apply(
        {"adds": [{"parentId": 0, "node": node(n), "nextId": n - 1} for n in ids[1:]]}
    )
    assert [child.id for child in page.root.children()] == list(reversed(ids))
    page.apply({"removes": [{"id": n} for n in ids]})
    assert page.snapshot() == node(0)


NESTED_SESSION = [
    event(4, 0, href="https://app.example/"),
    event(2, 10, node=node(1, node(2, node(3)), node(4))),
    mutation_event(20, removes=[2], adds=[(4, node(5, node(6)))]),
    mutation_event(30, adds=[(3, node(7)), (1, node(6))]),
    event(3, 40, source=2, type=2, id=6),
    mutation_event(50, removes=[4]),
]


@pytest.mark.parametrize(
    ("cuts", "origins"),
    [
        ([(0, 30)], ["moved", "rebuilt", "kept", "kept"]),
        ([(20, 20), (30, 30), (50, 50)], ["kept", "kept", "rebuilt", "kept"]),
    ],
)
def test_cut_inserts_one_nested_page_snapshot_per_gap(spark, cuts, origins):
    edits = [edit("cut", *bounds) for bounds in cuts]
    uploads = make_df(spark, "recordings", [recording(1, NESTED_SESSION, edits=edits)])
    result = replay_safe_cut(events.scan_events(uploads), uploads).sort("seq").collect()
    assert [row.origin for row in result] == origins

    snapshot = json.loads(result[origins.index("rebuilt")].event_json)
    page = node(1, node(4, node(5)), node(6))
    assert snapshot == {"type": 2, "timestamp": START_MS + 40, "data": {"node": page}}
