"""Consecutive polls of a key, paired in stream state.

The delta streams pair each poll of a key (a wait type, a file, a request) with the poll before it.
Every key has a state of its own and only its own clock: how far other servers are ahead or behind
never matters, so a server whose files arrive late loses nothing. The pairs leave the state with the
columns that ``operators.polls.pair_with_previous`` gives, and the reports compute on from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class PairWithPrevious(StatefulProcessor):
    """Emits each row of a key together with the row before it, in the order of ``order``.

    ``within`` names columns that tell apart what is paired separately inside one key. Rows that are not
    later than the last one paired are dropped, which also removes repeats. If ``expire`` is set, what has
    had no poll for that long before the newest poll of the same key is forgotten.
    """

    def __init__(self, fields: str, order: Sequence[str], carry: Sequence[str], within: Sequence[str], one_per_time: bool, expire: dt.timedelta | None):
        self.fields, self.order, self.carry, self.within = fields, list(order), list(carry), list(within)
        self.one_per_time, self.expire = one_per_time, expire

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", f"polls array<struct<{self.fields}>>")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        # Columns are found by place, and each poll's rank in the order is made once: a backlog has many polls per key.
        first = next(rows)
        names = first.__fields__
        order, carry, within = ([names.index(c) for c in some] for some in (self.order, self.carry, self.within))
        pair = Row(*names, *(f"prev_{c}" for c in self.carry))
        compared = 1 if self.one_per_time else len(order)

        def ranked(row: Row) -> tuple[list, tuple]:
            values = tuple(row)
            return [(values[i] is not None, values[i]) for i in order], values  # nulls first

        held = self.latest.get()
        latest = {tuple([row[i] for i in within]): (rank, row) for rank, row in map(ranked, held[0] if held else [])}
        for rank, row in sorted(map(ranked, chain([first], rows)), key=itemgetter(0)):
            own = tuple([row[i] for i in within])
            if own in latest:
                last_rank, last = latest[own]
                if rank[:compared] <= last_rank[:compared]:
                    continue
                yield pair(*row, *[last[i] for i in carry])
            latest[own] = rank, row
        kept = [row for _, row in latest.values()]
        if self.expire is not None:
            time = order[0]
            oldest = max(row[time] for row in kept) - self.expire
            kept = [row for row in kept if row[time] >= oldest]
        self.latest.update((kept,))

    def close(self) -> None:
        pass


def paired_stream(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
    within: Sequence[str] = (), one_per_time: bool = False, expire: dt.timedelta | None = None,
) -> DataFrame:
    """Each row of ``stream`` with the previous row of its key: adds ``prev_<c>`` for the time and each of ``carry``.

    ``order`` starts with the time column, which may not be null. Start the query with ``start_keyed``.
    """
    kinds = {f.name: f.dataType.simpleString() for f in stream.schema}
    carried = list(dict.fromkeys([order[0], *carry]))
    out = ", ".join([*(f"`{c}` {k}" for c, k in kinds.items()), *(f"`prev_{c}` {kinds[c]}" for c in carried)])
    fields = ", ".join(f"`{c}`: {k}" for c, k in kinds.items())
    pairing = PairWithPrevious(fields, order, carried, within, one_per_time, expire)
    return stream.groupBy(*keys).transformWithState(pairing, out, "Append", "None")


def start_keyed(writer: DataStreamWriter, stream: DataFrame, path: str) -> StreamingQuery:
    """Start a query with keyed state; such state needs the RocksDB store, which a query takes from the session when it starts."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start(path)
    finally:
        conf.set(STATE_STORE, before)
