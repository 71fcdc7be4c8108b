"""Per-team forecast error metrics, updated from issued forecasts and weekly reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from panelcast.operators.issued import forecast_error, standing_forecasts
from panelcast.operators.reports import HISTORY_SCHEMA, merge_histories
from panelcast.sources.keyed_table import KeyedTable

SCORE_KEYS = ("team", "origin_week", "step")
SCORE_SCHEMA = (
    "team string, origin_week date, step int, n_pairs bigint, mae double, rmse double"
)
SUM_SCHEMA = (
    "pair_bucket int, n_buckets int, team string, origin_week date, step int,"
    " n_pairs bigint, absolute double, square double"
)
PAIR_SCHEMA = (
    "county_id bigint, team string, origin_week date, step int, forecast_id bigint,"
    " predicted double, error double"
)


class ScoreStore:
    """Maintains county ``series``, active forecasts and their errors (``pairs``), and ``scores``.

    A stream-stream join would not work here: one late report can zero-fill a gap in a series,
    which makes forecasts scorable for weeks that appear in no report.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.series = KeyedTable(
            spark, f"{folder}/series", HISTORY_SCHEMA, ["county_id"]
        )
        self.pairs = KeyedTable(spark, f"{folder}/pairs", PAIR_SCHEMA, ["county_id"])
        self.scores = KeyedTable(
            spark, f"{folder}/scores", SCORE_SCHEMA, SCORE_KEYS, buckets=1
        )
        self.sums = KeyedTable(
            spark, f"{folder}/sums", SUM_SCHEMA, ["pair_bucket"], buckets=1
        )

    def merge(self, forecasts: DataFrame, reports: DataFrame) -> None:
        """Rescore the counties that appear in either input. Either input may be empty."""
        county_ids = forecasts.select("county_id").union(reports.select("county_id"))
        self.series.upsert(merge_histories(self.series.read(only=county_ids), reports))

        all_forecasts = self.pairs.read(only=county_ids).unionByName(
            forecasts, allowMissingColumns=True
        )
        active_forecasts = standing_forecasts(all_forecasts)
        joined = active_forecasts.join(
            self.series.read(only=county_ids), "county_id", "left"
        )
        self.pairs.upsert(
            joined.select(*active_forecasts.columns, forecast_error().alias("error"))
        )

        # Re-aggregate affected buckets, since incremental updates would accumulate float error.
        bucket_count = lit(self.pairs.bucket_count())
        rebucketed = (
            self.sums.read().filter(~col("n_buckets").eqNullSafe(bucket_count)).count()
            > 0
        )
        affected_pairs = self.pairs.read_buckets(
            None if rebucketed else self.pairs.buckets_of(county_ids)
        )
        sums = affected_pairs.groupBy(
            col("bucket").alias("pair_bucket"), *SCORE_KEYS
        ).agg(
            bucket_count.alias("n_buckets"),
            expr("count(error) AS n_pairs"),
            expr("sum(abs(error)) AS absolute"),
            expr("sum(error * error) AS square"),
        )
        (self.sums.replace if rebucketed else self.sums.upsert)(sums)
        non_empty_sums = self.sums.read().filter("n_pairs > 0")
        scores = non_empty_sums.groupBy(*SCORE_KEYS).agg(
            expr("sum(n_pairs) AS n_pairs"),
            expr("sum(absolute) / sum(n_pairs) AS mae"),
            expr("sqrt(sum(square) / sum(n_pairs)) AS rmse"),
        )
        self.scores.replace(scores)
