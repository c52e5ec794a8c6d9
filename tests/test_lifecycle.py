from datetime import date

import pytest

from studwork.operators import lifecycle, survival
from studwork.operators.frames import create_metadata_df
from studwork.parameters import RiskCalendar
from tests.awkward_tables import SET_LIFECYCLE
from tests.helpers import assert_same_rows, make_df

# Remission times from Freireich et al. (1963), a standard survival analysis dataset.
# Negative values mark censored observations.
TREATED = [
    6,
    6,
    6,
    -6,
    7,
    -9,
    10,
    -10,
    -11,
    13,
    16,
    -17,
    -19,
    -20,
    22,
    23,
    -25,
    -32,
    -32,
    -34,
    -35,
]
UNTREATED = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


@pytest.fixture
def durations(spark):
    rows = [(True, abs(t), t < 0) for t in TREATED] + [
        (False, t, False) for t in UNTREATED
    ]
    return create_metadata_df(
        spark, rows, "treated boolean, duration_months int, censored boolean"
    )


def test_label_window_bounds_are_inclusive(spark):
    labels_df = lifecycle.build_retirement_labels(
        make_df(spark, "set_lifecycle", SET_LIFECYCLE)
    )
    assert_same_rows(
        labels_df.select("set_num", "label"),
        [("A", 1), ("B", 0), ("C", 0), ("D", 0), ("E", 1), ("Z", 0)],
    )


@pytest.mark.parametrize(
    ("last_day", "labels"), [(date(2025, 7, 1), 6), (date(2025, 6, 30), 0)]
)
def test_no_labels_when_horizon_exceeds_history_end(spark, last_day, labels):
    lifecycle_df = make_df(spark, "set_lifecycle", SET_LIFECYCLE)
    calendar = RiskCalendar(history_end=last_day)
    assert lifecycle.build_retirement_labels(lifecycle_df, calendar).count() == labels


def test_horizon_end_clamps_to_month_end():
    assert lifecycle.horizon_end(RiskCalendar(training_day=date(2022, 8, 31))) == date(
        2024, 2, 29
    )


def test_kaplan_meier_matches_published_values(durations):
    curve_df = survival.kaplan_meier(durations, ["treated"]).filter(
        "treated AND retired > 0"
    )
    estimates = [row.survival for row in curve_df.orderBy("duration_months").collect()]
    assert estimates == pytest.approx(
        [0.857, 0.807, 0.753, 0.690, 0.627, 0.538, 0.448], abs=1e-3
    )


def test_log_rank_matches_published_values(durations):
    result = survival.log_rank(durations, ["treated"]).first()
    assert tuple(result[1:]) == pytest.approx((21, 9, 19.25, 16.79), abs=0.01)
