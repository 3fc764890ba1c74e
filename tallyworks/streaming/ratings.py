"""Streaming jobs that rank movies from incoming ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    lit,
    timestamp_seconds,
    zeroifnull,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import greatest_per_key, top_k_per_group
from tallyworks.ratings.catalogue import get_titles
from tallyworks.ratings.votes import VOTE_KEY, is_valid_rating
from tallyworks.sources.datasets import SCHEMAS
from tallyworks.sources.snapshots import KeyedTable, SnapshotTable
from tallyworks.streaming.job import StreamJob


class TopRatedStream(StreamJob):
    """Maintains the ``k`` top-rated movies for men and for women as users update their ratings.

    Each batch updates three tables in order: the latest votes, the totals per sex and movie, and
    the rankings. The first two record the batch ID in their commit metadata, so a replayed batch
    resumes at the step that failed.
    """

    input_schema = SCHEMAS["ratings"]

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        viewers: DataFrame,
        movies: DataFrame,
        more_than: int = 50,
        k: int = 10,
    ):
        super().__init__(spark, inbox, folder)
        self._sexes = (
            viewers.filter(col("sex").isin("M", "F"))
            .select("user_id", "sex")
            .distinct()
        )
        self._titles = get_titles(movies)
        self._more_than = more_than
        self._k = k
        self.votes = KeyedTable(
            spark,
            f"{folder}/votes",
            "user_id bigint, movie_id bigint, rate tinyint, times int, "
            "replaced struct<times: int, rate: tinyint>",
            keys=VOTE_KEY,
        )
        self.sums = SnapshotTable(
            spark,
            f"{folder}/sums",
            "sex string, movie_id bigint, rate_cnt bigint, rate_sum bigint",
        )
        self.lists = SnapshotTable(
            spark,
            f"{folder}/lists",
            "sex string, place int, movie_id bigint, movie_name string, avg_rate double, "
            "rate_cnt bigint",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.votes.notes().get("batch_id") != batch_id:
            valid_df = batch_df.filter(is_valid_rating())
            self.votes.upsert_greatest(valid_df, ["times", "rate"], batch_id=batch_id)
        if self.sums.notes().get("batch_id") != batch_id:
            self.sums.replace(
                self._corrected_sums(self.votes.last_upsert()), batch_id=batch_id
            )
        self.lists.replace(self._best_movies())

    def result(self) -> DataFrame:
        return self.lists.read()

    def _corrected_sums(self, changed_votes_df: DataFrame) -> DataFrame:
        deltas_df = lookup_join(changed_votes_df, self._sexes, "user_id").select(
            "sex",
            "movie_id",
            col("replaced.rate").isNull().cast("bigint").alias("rate_cnt"),
            (col("rate") - zeroifnull("replaced.rate"))
            .cast("bigint")
            .alias("rate_sum"),
        )
        return (
            self.sums.read()
            .unionByName(deltas_df)
            .groupBy("sex", "movie_id")
            .agg(
                F.sum("rate_cnt").alias("rate_cnt"), F.sum("rate_sum").alias("rate_sum")
            )
        )

    def _best_movies(self) -> DataFrame:
        eligible_df = (
            self.sums.read()
            .filter(col("rate_cnt") > self._more_than)
            .join(self._titles, "movie_id")
            .withColumn("avg_rate", col("rate_sum") / col("rate_cnt"))
        )
        return top_k_per_group(
            eligible_df, ["sex"], [desc("avg_rate"), "movie_id"], self._k
        )


class TrendingStream(StreamJob):
    """Maintains the ``k`` most-rated movies per four-week window, sliding by one week."""

    input_schema = SCHEMAS["ratings"]

    def __init__(self, spark: SparkSession, inbox: str, folder: str, k: int = 10):
        super().__init__(spark, inbox, folder)
        self._k = k
        schema = "window_start timestamp, place int, movie_id bigint, rate_cnt bigint, avg_rate double"
        self.charts = KeyedTable(
            spark, f"{folder}/charts", schema, keys=["window_start"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        window = F.window(timestamp_seconds("times"), "28 days", "7 days")
        return (
            df.dropna(subset=["movie_id", "times"])
            .groupBy(window, "movie_id")
            .agg(count("*").alias("rate_cnt"), avg("rate").alias("avg_rate"))
            .select(
                col("window.start").alias("window_start"),
                "movie_id",
                "rate_cnt",
                "avg_rate",
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the new top k must come from the stored top k or the batch top k.
        batch_top_df = self._chart(batch_df).withColumn("has_risen", lit(True))
        stored_top_df = self.charts.read().withColumn("has_risen", lit(False))
        candidates_df = greatest_per_key(
            stored_top_df.unionByName(batch_top_df),
            ["window_start", "movie_id"],
            ["rate_cnt", "has_risen", "avg_rate"],
        )
        has_changed = bool_or("has_risen").over(Window.partitionBy("window_start"))
        changed_df = candidates_df.withColumn("has_changed", has_changed).filter(
            "has_changed"
        )
        self.charts.upsert(self._chart(changed_df))

    def result(self) -> DataFrame:
        return self.charts.read()

    def _chart(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts, ["window_start"], [desc("rate_cnt"), "movie_id"], self._k
        )
