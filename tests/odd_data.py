"""Generate a small synthetic dataset with frequent nulls, duplicates, ties, invalid values and hot keys."""

import math
import random
from datetime import datetime, timedelta

from coplay.queries.inputs import TABLE_SCHEMAS
from tests.support import EDGE_CASE_IDS, write_rows

_USERS = [None, *EDGE_CASE_IDS, *(f"u{index}" for index in range(40))]
_GAMES = [
    None,
    "x" * 300,
    "\\N",
    "tab\t",
    *EDGE_CASE_IDS,
    *(f"g{index}" for index in range(25)),
]
_INVALID_DATES = [
    None,
    "",
    "2018-11-31",
    "2018/12/03",
    "2018-12",
    "1970-01-01",
    "20991231",
]
_NOT_FINITE = [math.nan, math.inf, -math.inf]
_RUN_DAY = datetime(2018, 12, 10)
_MIDNIGHT_EPOCH_SECONDS = 1544400000


class _RowGenerator:
    """Random row generator. Each method named after a table returns one row for that table."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values, edge_cases=(), edge_case_rate=0.1):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def user(self):
        return self.pick(_USERS, ["unknown"], 1 / 3)

    def game(self):
        return self.pick(_GAMES, ["hit"], 1 / 3)

    def play_log(self, index):
        day = _RUN_DAY - timedelta(self.pick(range(22), range(95), 0.4))
        ymd = self.pick([f"{day:%Y-%m-%d}", f"{day:%Y%m%d}"], _INVALID_DATES)
        playtime = self.pick([61, 100, 200, 3599], [None, -1, 0, 60, 3600, 10**9])
        opens = self.pick([1, 1, 2, 3], [None, 0, -1, 2**31 - 1], 0.2)
        return (
            self.user(),
            self.game(),
            playtime,
            opens,
            ymd,
            day + timedelta(hours=self.pick([6, 24, 30], [48, 700])),
        )

    def user_ratings(self, index):
        pref = self.pick([0.5, 1.0, 3.0, 5.0], [None, 0.0, -1.0, *_NOT_FINITE], 0.25)
        return (
            self.user(),
            self.game(),
            pref,
            _RUN_DAY - timedelta(self.pick([2, 10, 11, 20, 30, 40])),
        )

    def rating_lines(self, index):
        fields = [
            self.pick(EDGE_CASE_IDS, ["\\N"]),
            self.pick(EDGE_CASE_IDS),
            self.pick(["4", " -0.5"], ["3,5", "NaN", "", "1\t"]),
        ]
        return 3 * index, self.pick(
            ["\t".join(fields)], [None, "", ",".join(fields), "userid\titemid\tpref"]
        )

    def related_games(self, index):
        return (
            self.game(),
            self.game(),
            self.pick(
                [0.1, 0.25, 0.5, 0.00005], [None, 0.0, -0.3, 1.5, *_NOT_FINITE], 0.2
            ),
        )

    def recomm_batches(self, index):
        user, game = self.user(), self.game()
        key = self.pick(["", "_"]).join([user or "", game or ""])
        ts = (
            _MIDNIGHT_EPOCH_SECONDS
            - 86_400 * self.pick(range(1, 15), [-1, 20, 30, 31], 0.3)
            + self.pick([0, 21_600], [-1])
        )
        return key, user, game, self.pick([0.1, 0.2, 1 / 3], [0.0, *_NOT_FINITE]), ts

    recomm_store = recomm_batches

    def orders(self, index):
        return index, self.pick([None, *range(40)], [7], 1 / 3)

    def lineitem(self, index):
        return self.pick(range(110)), self.pick([None, *range(40)], [9], 1 / 3)


def write_edge_case_tables(data_dir, seed=0):
    generator = _RowGenerator(seed)
    row_counts = {"play_log": 1200, "orders": 100}
    for name, schema in TABLE_SCHEMAS.items():
        values = [
            getattr(generator, name)(index)
            for index in range(row_counts.get(name, 500))
        ]
        if name in ("recomm_store", "rating_lines", "orders"):
            values = list({row[0]: row for row in values}.values())
        else:
            values += values[::10]
        write_rows(f"{data_dir}/{name}.parquet", values, schema)
