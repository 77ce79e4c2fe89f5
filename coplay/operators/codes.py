"""Dictionary encoding of long game ids as compact integers for multiplication, shuffles and broadcasts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coplay.operators.ranking import rank_all
from coplay.staging import MaterializedFrame


@dataclass(frozen=True)
class GameCodes:
    """A mapping of game ids to 1-based integer codes. Codes preserve id order, so tie-breaking is unchanged."""

    games: MaterializedFrame

    @classmethod
    def of(cls, df: DataFrame) -> GameCodes:
        """Assign a code to every distinct itemid in ``df``."""
        ranked = rank_all(
            df.select(col("itemid").alias("game_id")).distinct(), ["game_id"]
        )
        code = col("place").cast("int").alias("game_code")
        return cls(ranked.narrowed(lambda games: games.select("game_id", code)))

    def encode(self, df: DataFrame, column: str = "itemid") -> DataFrame:
        """Replace the ids in ``column`` with codes, dropping rows whose game has no code."""
        return self._exchange(df, column, "game_id", "game_code")

    def decode(self, df: DataFrame, column: str = "itemid") -> DataFrame:
        """Replace the codes in ``column`` with the original ids."""
        return self._exchange(df, column, "game_code", "game_id")

    def _exchange(
        self, df: DataFrame, column: str, source_col: str, target_col: str
    ) -> DataFrame:
        mapping = self.games.lookup.select(col(source_col).alias(column), target_col)
        return (
            df.join(mapping, column)
            .withColumn(column, col(target_col))
            .select(*df.columns)
        )
