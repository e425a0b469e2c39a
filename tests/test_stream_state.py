"""The pairing of polls in stream state, fed in batches, against a brute-force pairing of all polls."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from fleetlens.streaming.state import PairWithPrevious

T = dt.datetime(2024, 3, 1)


class FakeValue:
    """The part of a value state that the pairing uses, kept in memory."""

    def __init__(self):
        self.value = None

    def getValueState(self, name, fields):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


polls = st.lists(st.tuples(st.sampled_from("XY"), st.integers(0, 12), st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 5)), max_size=40)


def order_of(row):
    return row[1], row[2] is not None, row[2] or 0, row[3]


def brute(rows, one_per_time):
    out = []
    for part in "XY":
        mine = sorted({r for r in rows if r[0] == part}, key=order_of)
        if one_per_time:
            mine = [r for i, r in enumerate(mine) if not i or mine[i - 1][1] != r[1]]
        out += [(*cur, prev[1], prev[2]) for prev, cur in zip(mine, mine[1:])]
    return sorted(out, key=repr)


@settings(max_examples=100, deadline=None)
@given(polls, st.lists(st.integers(1, 12), max_size=4), st.booleans())
def test_batches_pair_like_the_whole_history(rows, cuts, one_per_time):
    pairing = PairWithPrevious("", ["at", "a", "b"], ["at", "a"], ["part"], one_per_time, None)
    pairing.init(FakeValue())
    named, got = Row("part", "at", "a", "b"), []
    bounds = [-1, *sorted(set(cuts)), 99]
    for low, high in zip(bounds, bounds[1:]):
        batch = [named(*r) for r in rows if low < r[1] <= high]
        if batch:
            # Delivered twice: repeats never pair again.
            for _ in range(2):
                state = pairing.latest.value
                pairing.latest.value = None if state is None else ([named(*r) for r in state[0]],)
                got += [tuple(r) for r in pairing.handleInputRows(None, iter(batch), None)]
    assert sorted(got, key=repr) == brute(rows, one_per_time)


def test_polls_are_forgotten_by_the_clock_of_their_key():
    pairing = PairWithPrevious("", ["at"], ["at"], ["part"], False, dt.timedelta(days=1))
    pairing.init(FakeValue())
    named = Row("part", "at")
    list(pairing.handleInputRows(None, iter([named("old", T), named("new", T + dt.timedelta(hours=30)), named("also", T + dt.timedelta(hours=6))]), None))
    assert sorted(r[0] for r in pairing.latest.value[0]) == ["also", "new"]


def test_null_parts_are_a_part_of_their_own():
    pairing = PairWithPrevious("", ["at", "a"], ["at", "a"], ["part"], False, None)
    pairing.init(FakeValue())
    named = Row("part", "at", "a")
    batch = [named(None, 2, 7), named("X", 1, None), named(None, 1, None), named("X", 2, None), named(None, 2, 7), named(None, 2, None)]
    got = [tuple(r) for r in pairing.handleInputRows(None, iter(batch), None)]
    assert got == [("X", 2, None, 1, None), (None, 2, None, 1, None), (None, 2, 7, 2, None)]
    assert sorted(map(tuple, pairing.latest.value[0]), key=repr) == [("X", 2, None), (None, 2, 7)]


def test_pairing_looks_up_no_column_twice():
    looked_up = []

    class Watched(Row):
        def __getitem__(self, item):
            looked_up.append(item)
            return super().__getitem__(item)

    pairing = PairWithPrevious("", ["at", "a", "b"], ["at", "a"], [], False, None)
    pairing.init(FakeValue())
    batch = [Watched(at=i, a=i, b=i) for i in range(20)]
    assert len(list(pairing.handleInputRows(None, iter(batch), None))) == 19
    assert len(looked_up) <= 3 * len(batch)
