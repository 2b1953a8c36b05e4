"""A timer for each pending payment link, kept in Spark's keyed state."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Ship the timers to the Python workers by value, so they run even where the
# package itself is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPIRY_SCHEMA = "ticket_number string, merchant_id bigint, expires_us bigint, withdrawn boolean"


class LinkTimers(StatefulProcessor):
    """Expires a link when the watermark reaches its end, unless it was paid or refused in time.

    An outcome in time that arrives after the expiry withdraws it. Either way the link is then settled for good and its
    state goes; only links without such an outcome keep any.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.link = handle.getValueState("link", "merchant_id bigint, expires_us bigint, expired boolean")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.link.update((initialState.merchant_id, initialState.expires_us, False))
        # Timers and watermarks count milliseconds. The watermark has to reach the end, not to pass it.
        self.handle.registerTimer(initialState.expires_us // 1000 - 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        link = self.link.get() if self.link.exists() else None
        if link is not None and any(row.at_us <= link[1] for row in rows):
            if link[2]:
                yield Row(ticket_number=key[0], merchant_id=link[0], expires_us=link[1], withdrawn=True)
            else:
                self.handle.deleteTimer(link[1] // 1000 - 1)
            self.link.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        link = self.link.get()
        self.link.update((link[0], link[1], True))
        yield Row(ticket_number=key[0], merchant_id=link[0], expires_us=link[1], withdrawn=False)
