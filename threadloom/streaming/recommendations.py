"""A streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from threadloom.models.factors import FactorModel
from threadloom.models.recommender import TOP_COMMUNITIES, recommend_for_requests
from threadloom.sources.batches import BATCH_COLUMN, BatchTable
from threadloom.streaming.job import StreamingJob

_RECOMMENDATION_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("place", IntegerType())
    .add("subreddit", StringType())
    .add("score", DoubleType())
)


class Recommendations(StreamingJob):
    """Appends the top ``k`` communities for each request to ``answers``, using a static model."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: FactorModel,
        k: int = TOP_COMMUNITIES,
    ):
        super().__init__(spark, path)
        self.model, self.k = model, k
        self.answers = BatchTable(spark, f"{path}/answers")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.answers.write_once(
            batch_id, recommend_for_requests(self.model, rows, self.k)
        )

    def result(self) -> DataFrame:
        return self.answers.read(_RECOMMENDATION_SCHEMA).drop(BATCH_COLUMN)
