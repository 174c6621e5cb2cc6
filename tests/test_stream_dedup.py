"""When the stream's deduplication looks at a key again."""

import pandas as pd

from flowtide.streaming.dedup import _dedup_fn


class State:
    """The state of one key before any hit is behind the watermark."""

    exists, wakes = False, None

    def getCurrentWatermarkMs(self):
        return 0

    def update(self, value):
        self.value = value

    def setTimeoutTimestamp(self, ms):
        self.wakes = ms


def test_a_key_wakes_when_a_row_can_close():
    def wakes(*seconds, max_hits=None):
        state, hits = State(), [[s * 1_000_000, s, 0] for s in seconds]
        assert not list(_dedup_fn(60, max_hits)(({"name": "a"},), iter([pd.DataFrame({"hit": hits})]), state))
        return state.wakes // 1000

    assert wakes(10, 50, 30) == 50 + 60  # one row: when its gap has passed
    assert wakes(10, 30, 91, 100) == 91  # at the first hit after a gap
    assert wakes(10, 20, 30, 40, max_hits=3) == 30  # at the hit that fills the row
    assert wakes(10, 20, max_hits=3) == 20 + 60


def test_a_null_in_the_key_stays_null():
    state = State()
    state.getCurrentWatermarkMs = lambda: 100_000
    out = list(_dedup_fn(60, None)(({"name": "a", "kind": float("nan")},), iter([pd.DataFrame({"hit": [[10_000_000, 1, 0]]})]), state))
    assert out[0]["row"].tolist() == [{"name": "a", "kind": None, "chunk": 0, "first_us": 10_000_000, "last_us": 10_000_000, "count": 1}]
